"""Token alignment, infilling and byte-level encoding against plain statements of their rules."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskstream.llm import alignment, byte_pairs, infill, queries

# Made up for the tests: spaces of all kinds, special tokens as plain text, signs that a vocabulary
# changes, scripts without spaces, and marks in the text.
TEXTS = [
    "The quick brown fox jumps over the lazy dog, doesn't it?",
    "Der schnelle Fuchs  springt\n\n über Zäune und läuft 12345 Meter.",
    " leading and trailing ",
    "<|endoftext|> and </s> are plain text here <unk>",
    "日本語のテキスト、スペースなし。 한국어 ไทย",
    "tabs\tand\r\nbreaks\x0b\x1c\x85 no-break space em　wide",
    "a ▁ sign that stands for a space",
    "é é \U0001f600‍\U0001f525 \x00 end",
    "a <P> mark, <S> another",
    "x",
    "",
    None,
]


def texts_of(seed, count):
    rng = random.Random(seed)
    words = " ".join(t for t in TEXTS if t).split(" ") + ["\n", "", "  ", "tokenizers", "'s", "1.5e3"]
    return TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(count)]


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept") for i, text in enumerate(texts_of(7, 60))]
    return spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, block string").repartition(4)


# Alignment


def aligned(texts, folder):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=alignment.piece_file(folder))
    byte_of = {b: s for s, b in byte_pairs.byte_pairs(byte_pairs.rank_file(folder)).ranks.items()}

    def piece(i):
        name = second.id_to_piece(i)
        return bytes.fromhex(name[3:5]) if second.is_byte(i) else name.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [[byte_of[i] for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            a, b, parts = [], [], [[], []]
        spans = []
        for side in parts:
            at, spans_of = 0, []
            for token in side:
                spans_of.append((at, at + len(token)))
                at += len(token)
            spans.append(spans_of)
        links, j = [], 0
        for i, (start, end) in enumerate(spans[0]):
            while j and spans[1][j - 1][1] > start:
                j -= 1
            while j < len(b) and spans[1][j][0] < end:
                if spans[1][j][1] > start:
                    links.append((a[i], b[j]))
                j += 1
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = []
        for low, high in zip([0, *ends], ends, strict=False):
            inside = [[i for i, (_, e) in zip(ids, of, strict=True) if low < e <= high] for ids, of in zip((a, b), spans, strict=True)]
            groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        counts.update(links)
        rows.append((len(a), len(b), len(ends), links, sha(";".join(groups).encode()) if ends else ""))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (na, nb, ng, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for na, nb, ng, links, digest in rows
    ]


def test_alignment_matches_brute_force(docs):
    found = alignment.align_tokenizers(docs, byte_pairs.rank_file(), alignment.piece_file())
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = docs.select("doc_id", "text").collect()
    expected = aligned([r.text for r in rows], os.environ["TOKENIZER_DIR"])
    got = sorted((r.doc_id, *(r[c] for c in columns)) for r in found.collect())
    assert got == sorted((r.doc_id, *e) for r, e in zip(rows, expected, strict=True))


def test_alignment_of_odd_rows(odd_docs, no_docs):
    files = byte_pairs.rank_file(), alignment.piece_file()
    rows = alignment.align_tokenizers(odd_docs, *files).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id for r in rows if not r.n_a} == {3, 4}
    assert alignment.align_tokenizers(no_docs, *files).count() == 0


# Infilling


def infilled(doc_id, text):
    text = text or ""
    h = [int(sha(f"1:{doc_id}".encode())[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_matches_brute_force(spark, docs):
    long = "".join(random.Random(3).choices("ab é日\U0001f600<>PSM", k=100_000)).replace("<P>", "").replace("<S>", "").replace("<M>", "")
    docs = docs.drop("block").union(spark.createDataFrame([(i, long[i:]) for i in range(1000, 1012)], "doc_id bigint, text string"))
    planned = infill.planned_cuts(infill.text_frames(docs))
    expected = sorted((r.doc_id, *infilled(r.doc_id, r.text)) for r in docs.collect())
    key = lambda row: str(row[0])
    got = sorted((tuple(r) for r in infill.fill_in_middle(planned).collect()), key=key)
    assert got == sorted(expected, key=key) and {r[2] for r in got} == {"plain", "psm", "spm"}
    digests = infill.infill_digests(planned).join(docs.distinct(), "doc_id").collect()
    assert len(digests) == len(expected)
    outputs = {row[0]: row[5] for row in expected}
    assert all(r.output_sha256 == sha(outputs[r.doc_id].encode()) for r in digests)
    assert all(r.restored_sha256 == sha((r.text or "").encode()) for r in digests)


def test_frames_open_only_what_a_cut_divides():
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 20_000))) * 3
    frames = infill.Frames.of(text)
    size = infill.FRAME_CHARS
    for start, stop in ((0, len(text)), (size, 2 * size), (size - 1, 2 * size + 1), (5, 6), (7, 7), (59_999, 60_000)):
        part = frames.cut(start, stop)
        assert b"".join(part.stream()).decode() == text[start:stop] and len(part) == stop - start
    assert frames.cut(1, 2 * size + 1).data[1] is frames.data[1]


def test_infilling_of_odd_rows(odd_docs, no_docs):
    rows = infill.infill_digests(infill.planned_cuts(infill.text_frames(odd_docs))).collect()
    assert len(rows) == odd_docs.count() and {r.form for r in rows if r.n == 0} == {"plain"}
    assert infill.fill_in_middle(infill.planned_cuts(infill.text_frames(no_docs))).count() == 0


# Byte-level encoding


def test_long_texts_are_cut_where_nothing_changes():
    tiktoken = pytest.importorskip("tiktoken")
    encoder = byte_pairs.byte_pairs(byte_pairs.rank_file())
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(11)
    white = [" ", " ", " ", "  ", "\n", "\n\n ", "\t", " ", "  ", "\x1c", "\x85", " " * 5000, "\n" * 4999 + " "]
    for _ in range(150):
        text = "".join(rng.choice([rng.choice(white), rng.choice(["a", "it's", "12", "!?", "日本", "é"])]) for _ in range(80))
        parts = list(byte_pairs.safe_parts(text, size=rng.randint(1, 40)))
        assert "".join(parts) == text
        assert [i for part in parts for i in whole.encode_ordinary(part)] == whole.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 2_000_000, " " * 2_000_000 + "x", "a" * 300_000, "word " * 50_000, "x" + "\n" * 1_500_000])
def test_very_long_texts_come_back(text):
    encoder = byte_pairs.byte_pairs(byte_pairs.rank_file())
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_byte_encoding_matches_the_tokenizer(docs, odd_docs, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    texts = docs.select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    expected = sorted(
        (str(r.doc_id), whole.encode(r.text or "", add_special_tokens=False).ids, (r.text or "").encode()) for r in texts.collect()
    )
    encoded = byte_pairs.encode_texts(texts, byte_pairs.rank_file()).collect()
    assert sorted((str(r.doc_id), r.token_ids, bytes(r.decoded)) for r in encoded) == expected
    digests = byte_pairs.text_digests(texts, byte_pairs.rank_file()).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in digests) == sorted(
        (i, len(ids), sha(b"".join(x.to_bytes(4, "little") for x in ids)), sha(data)) for i, ids, data in expected
    )
    assert byte_pairs.encode_texts(no_docs, byte_pairs.rank_file()).count() == 0


def test_queries_return_every_document(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    restored = queries.infill_digests(spark, sf0001).join(docs, "doc_id")
    assert restored.where(F.col("restored_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)).count() == docs.count()
    decoded = queries.byte_token_digests(spark, sf0001).join(docs, "doc_id")
    assert decoded.where(F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)).count() == docs.count()
    aligned_rows = queries.tokenizer_alignment(spark, sf0001)
    assert aligned_rows.where("n_links = n_a + n_b - n_groups").count() == docs.count()
