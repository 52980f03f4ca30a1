"""Column expressions shared by the operators; all run inside the JVM."""

from shoal.functions.expressions import (
    decade,
    flow_label,
    null_tokens_to_null,
    number_or_null,
    quality_label,
    ratio,
    scale_to_usd,
    species_match,
    strict_double,
    strict_long,
    trusted,
    unit_price,
)

__all__ = [
    "decade",
    "flow_label",
    "null_tokens_to_null",
    "number_or_null",
    "quality_label",
    "ratio",
    "scale_to_usd",
    "species_match",
    "strict_double",
    "strict_long",
    "trusted",
    "unit_price",
]
