"""Array literals."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence[Any], element_type: str) -> Column:
    """Build a typed array literal; dicts become structs. It is sent to the JVM in one call regardless of length."""
    json_text = json.dumps(list(values), default=lambda dt: dt.isoformat())
    return F.from_json(F.lit(json_text), f"array<{element_type}>", {"mode": "FAILFAST"})
