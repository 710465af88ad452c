"""Strict reading of JSON text in one parse.

JSON readers stop at the end of a document and don't see what follows it.  So a
text is parsed as the first item of an array whose second item is the text's own
hash: only a whole document, with nothing after it, leaves the hash in its place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sealed_json(text: Column) -> Column:
    """The text followed by its hash, as a variant array; null if that is no JSON."""
    seal = F.xxhash64(text).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")))


def whole_document(sealed: Column, text: Column, kind: str) -> Column:
    """The document as ``kind``; null unless the text is one JSON document, and of that kind."""
    return F.when(F.try_variant_get(sealed, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(sealed, "$[0]", kind))


def json_fields(sealed: Column, text: Column, *names: str) -> Column:
    """A struct with the variant in each of the named top-level fields; null unless the text is an object.

    A missing field is null, and a field that holds ``null`` is a variant.
    """
    return whole_document(sealed, text, "struct<" + ",".join(f"`{name}`:variant" for name in names) + ">")


def json_value(variant: Column, kind: str, path: str = "$") -> Column:
    """The value at ``path`` if it is written as ``kind`` (string or bigint); others are not converted."""
    found = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(found) == kind.upper(), F.try_variant_get(variant, path, kind))
