"""DataFrame-to-DataFrame transforms. Each works on a batch or, where noted, a stream."""
