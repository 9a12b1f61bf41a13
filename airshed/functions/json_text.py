"""Strict parsing of JSON string columns."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

from airshed.functions.values import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` as the DDL type ``schema``, returning null unless it is exactly one JSON value of that type.

    On its own, ``from_json`` ignores anything after the first value and returns partial results on a type
    mismatch. Wrapping the input in an envelope object turns both cases into parse failures. The envelope ends
    with a randomly named sentinel field, so crafted input cannot close the envelope early and still pass.
    """
    sentinel_field = f"closed_{uuid.uuid4().hex}"
    envelope = from_json(
        concat(lit('{"items":['), text, lit(f'],"{sentinel_field}":true}}')),
        f"items array<{schema}>, {sentinel_field} boolean, error string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_item(parsed: Column) -> Column:
        is_valid = (
            parsed["error"].isNull()
            & parsed[sentinel_field]
            & (size(parsed["items"]) == 1)
        )
        return when(is_valid, get(parsed["items"], 0))

    # Bind the envelope to a lambda variable so that it is parsed only once and without schema pruning.
    return get(transform(array(envelope), extract_single_item), 0)
