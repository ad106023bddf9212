"""DataFrame operators: decoding, the per-device acceptance rule, delivery and reports."""
