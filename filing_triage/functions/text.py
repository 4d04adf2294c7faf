"""Text helpers: code-fence stripping and company-name normalisation."""

from __future__ import annotations

import json
import re
import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

# Unicode white space at either end of the text.
_OUTER_SPACE = r"(?U)^\s+|\s+\z"
_FENCE_OPEN = r"^```(?:json)?"
_FENCE_CLOSE = r"```\z"


def strip_code_fence(content: Column) -> Column:
    """Trim, drop one leading fence (optionally tagged lower-case json) and one trailing fence, trim.

    Text inside is untouched; an upper-case JSON tag stays.
    """
    text = F.regexp_replace(content, _OUTER_SPACE, "")
    text = F.regexp_replace(text, _FENCE_OPEN, "")
    text = F.regexp_replace(text, _FENCE_CLOSE, "")
    return F.regexp_replace(text, _OUTER_SPACE, "")


def plain(value: Column) -> Column:
    """Lower-case text without outer white space."""
    return F.lower(F.regexp_replace(value, _OUTER_SPACE, ""))


_SPACES = re.compile(r"\s+")


def normalise_name(name: str | None) -> str | None:
    """NFKC, case folding, trimming and collapsing inner white space to one space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return _SPACES.sub(" ", folded).strip()


@pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """The comparison key of company names, computed in Arrow batches."""
    return names.map(normalise_name, na_action="ignore")


class _Number(str):
    """A JSON number as it was written."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _json_text(value: object) -> str | None:
    """A string as it is, a number as written, NULL for null, anything else as compact JSON."""
    if value is None:
        return None
    # Half of a surrogate pair is valid in JSON but not in UTF-8.
    return (value if isinstance(value, str) else _compact(value)).encode(
        "utf-16", "surrogatepass").decode("utf-16", "replace")


def _compact(value: object) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


ITEM_FIELDS = ["company_name", "priority", "priority_reason"]
_REPLY = pa.struct([("is_json", pa.bool_()), ("has_list", pa.bool_()),
                    ("items", pa.list_(pa.struct([(f, pa.string()) for f in ITEM_FIELDS])))])


def read_priority_list(text: str | None) -> dict:
    """Whether a text is one strict JSON value, has a ``priority_list``, and the list's items.

    ``items`` is None unless all of them are objects. Of a repeated key the
    last value counts. A value nested too deeply for the parser is not JSON.
    """
    try:
        value = json.loads(text or "", parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
        found = value.get("priority_list") if isinstance(value, dict) else None
        items = None
        if isinstance(found, list) and all(isinstance(item, dict) for item in found):
            items = [{f: _json_text(item.get(f)) for f in ITEM_FIELDS} for item in found]
    except (ValueError, RecursionError):
        return {"is_json": False, "has_list": False, "items": None}
    return {"is_json": True, "has_list": isinstance(found, list), "items": items}


#: Replies held as Python objects at a time; these take many times the room of their texts.
_PARSED_AT_ONCE = 100


@arrow_udf(from_arrow_type(_REPLY))
def priority_list(texts: pa.Array) -> pa.Array:
    """``read_priority_list`` of each text, computed in Arrow batches."""
    parts = [pa.array([read_priority_list(t) for t in texts.slice(i, _PARSED_AT_ONCE).to_pylist()], _REPLY)
             for i in range(0, len(texts), _PARSED_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], _REPLY)


# Spark repeats a deterministic function wherever its result is tested, and moves such tests down to rows that
# are not distinct yet. Each repeat takes a Python process of its own, so these two are run only where they stand.
name_key = name_key.asNondeterministic()
priority_list = priority_list.asNondeterministic()
