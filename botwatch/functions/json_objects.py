"""Strict parsing of strings that should contain exactly one JSON object.

`from_json` alone stops reading at the end of the first value, so it accepts trailing garbage. It
returns the same result for malformed input and `{}`, and treats some syntax errors as field type
mismatches. The input is therefore wrapped as the first element of a two-element array, which must
be well-formed as a whole. The second element is a sentinel containing the input's MD5 digest. An
input cannot contain its own digest, so one that closes the array early is detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse `text` into a struct of `schema`, or null unless it is exactly one JSON object.

    A field whose value does not match its type is null, and the other fields are kept.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), digest, F.lit('"}]'))
    is_well_formed = (F.json_array_length(wrapped) == 2) & (
        F.get_json_object(wrapped, "$[1].seal") == digest
    )
    parsed = F.from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)
    return F.when(is_well_formed, F.get(parsed, 0))
