from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_DDL

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key size row words score lang_pred place count block trains left spans start item_id node _slice".split()


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Sequence[tuple]], DataFrame]:
    """Return a factory for multi-partition document DataFrames, with extra columns to expose name collisions."""
    return (
        lambda rows: frame(DOCUMENTS_DDL, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )
