"""Column-level helpers: strict id parsing, ISO instants, JSON field reads."""

from cdcweave.functions.parse import (
    first_present,
    iso_instant,
    is_true_text,
    parse_int,
    parse_plain_id,
)

__all__ = ["first_present", "iso_instant", "is_true_text", "parse_int", "parse_plain_id"]
