"""Loose deletion flags and blank-text tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case texts that mean "deleted" when the flag is a JSON string (compared untrimmed).
TRUE_TEXTS = ["true", "1", "t", "yes"]


def deleted_flag(v: Column) -> Column:
    """Decode a loosely typed ``is_deleted`` value held as a variant.

    A boolean is itself; a number is true when its integer part (toward zero) is non-zero;
    a string is true when its lower-case form is one of ``TRUE_TEXTS``; JSON null, a missing
    key, objects and arrays are false. The decision is made per value from its JSON type.
    """
    kind = F.schema_of_variant(v)
    as_bool = F.try_variant_get(v, "$", "boolean")
    as_num = F.try_variant_get(v, "$", "double")
    as_text = F.try_variant_get(v, "$", "string")
    numeric = ~(
        kind.isin("BOOLEAN", "STRING", "VOID") | kind.startswith("OBJECT") | kind.startswith("ARRAY")
    )
    return F.coalesce(
        F.when(v.isNull(), F.lit(False))
        .when(kind == "BOOLEAN", as_bool)
        .when(kind == "STRING", F.lower(as_text).isin(TRUE_TEXTS))
        .when(numeric, ~F.isnan(as_num) & (F.abs(as_num) >= 1))
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def has_visible_char(text: Column) -> Column:
    """True when ``text`` is non-null and holds a character that is not Unicode white space."""
    return F.coalesce(text.rlike(r"(?U)\S"), F.lit(False))
