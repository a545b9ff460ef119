"""Table reads, page decoding and the per-page select step."""
