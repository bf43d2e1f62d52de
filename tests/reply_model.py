"""Plain-Python statement of the reply extraction rules."""

import re

NO_MITIGATION = "The model did not provide a separate mitigation step."


def parse(reply):
    if reply is None:
        return None, None, "error"
    s = reply.strip()
    reason = mitigation = ""
    for line in re.split(r"\r\n|\r|\n", s):
        low = line.lower()
        has_r, has_m = "reason" in low, "mitigation" in low
        if has_r or has_m:
            if ":" not in line:
                return None, None, "error"
            text = line.split(":", 1)[1].strip()
            if has_r:
                reason = text
            if has_m:
                mitigation = text
    if reason == "" and mitigation == "":
        return s, NO_MITIGATION, "unformatted"
    return reason, mitigation, "ok"


def valid(reason):
    return reason is not None and reason.strip() != "" and reason.lower() != "not found"
