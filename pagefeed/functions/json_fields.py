"""Strictly typed reads of JSON fields, JVM-side, through Spark's variant type.

A payload is parsed once, whatever its size, and only its wanted fields are kept, each as a variant.
A field is read only when its JSON type is the one its column expects — an integer for ids, a string for
texts, a boolean for flags — so ``"page_id": "17"`` or ``"user_is_bot": "true"`` read as null
instead of being coerced.  Missing fields and JSON nulls read as null too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON type (as variant schema text) and Spark type of each supported field kind.
_KINDS = {
    "bigint": "BIGINT",
    "string": "STRING",
    "boolean": "BOOLEAN",
}


# JSON only: no single quotes and no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column, names: list[str]) -> Column:
    """Parse JSON text and keep the top-level fields ``names``; read the result with the functions below.

    The text is parsed as the only entry of an array, followed by the text's own hash.  Text that goes on after
    its first value adds an entry or breaks the array, and text that closes more than it opens hides the hash.
    Text that closes the array and opens another one passes that test.  It has a closing bracket, and such text
    also has to leave the hash readable as the value of a field, where no array can be closed.
    """
    digest = F.xxhash64(text)
    after = F.concat(F.lit(',"digest":'), digest.cast("string"), F.lit("}"))
    fields = ", ".join(f"`{name}`: variant" for name in names)
    entry = F.from_json(F.concat(F.lit('{"payload":['), text, F.lit("]"), after),
                        f"payload array<struct<{fields}>>, digest bigint", _STRICT)
    value = F.from_json(F.concat(F.lit('{"payload":'), text, after), "digest bigint", _STRICT)
    return F.struct(entry.alias("found"), digest.alias("digest"),
                    F.when(F.contains(text, F.lit("]")), value["digest"]).otherwise(digest).alias("closed"))


def is_object(parsed: Column) -> Column:
    """True when a parsed text is one JSON object and nothing else."""
    found = parsed["found"]
    whole = (found["digest"] == parsed["digest"]) & (parsed["closed"] == parsed["digest"]) & (F.size(found["payload"]) == 1)
    return F.coalesce(whole & F.get(found["payload"], 0).isNotNull(), F.lit(False))


def typed_field(parsed: Column, path: str, kind: str) -> Column:
    """The field at ``path`` (e.g. ``$.performer.user_id``) when its JSON type matches ``kind``
    (``bigint``, ``string`` or ``boolean``), else null."""
    name, _, rest = path.removeprefix("$.").partition(".")
    node = F.variant_get(F.get(parsed["found"]["payload"], 0)[name], f"$.{rest}" if rest else "$", "variant")
    return F.when(is_object(parsed) & (F.schema_of_variant(node) == F.lit(_KINDS[kind])),
                  F.variant_get(node, "$", kind))
