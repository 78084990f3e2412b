"""Compact encoding of string IDs for shuffles, where the default codec cannot compress random hex.

An ID of 32 lowercase hex digits is packed into 16 bytes. Any other string is unchanged, except that
a space is appended if it has 16 bytes or more. Packing is lossless and preserves equality, but not
sort order.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.columns import quoted

_PACK_SQL_TEMPLATE = r"""CASE
    WHEN octet_length({0}) < 16 THEN {0}
    WHEN {0} RLIKE r'\A[0-9a-f]{{32}}\z' THEN string(unhex({0}))
    ELSE concat({0}, ' ') END"""

_UNPACK_SQL_TEMPLATE = """CASE
    WHEN octet_length({0}) < 16 THEN {0}
    WHEN octet_length({0}) = 16 THEN lower(hex({0}))
    ELSE string(substring(binary({0}), 1, octet_length({0}) - 1)) END"""


def pack_ids(frame: DataFrame, ids: Collection[str]) -> DataFrame:
    """Pack the ``ids`` columns, skipping any that are absent or not of string type."""
    return _convert_id_columns(frame, ids, _PACK_SQL_TEMPLATE)


def unpack_ids(frame: DataFrame, ids: Collection[str]) -> DataFrame:
    """Restore IDs encoded by :func:`pack_ids`."""
    return _convert_id_columns(frame, ids, _UNPACK_SQL_TEMPLATE)


def with_packed_ids(
    func: Callable[..., DataFrame], ids: Collection[str], *dfs: DataFrame
) -> DataFrame:
    """Apply ``func`` to the DataFrames with ``ids`` packed, then unpack the result.

    ``func`` may only pass these columns through or compare them for equality.
    """
    return unpack_ids(func(*(pack_ids(frame, ids) for frame in dfs)), ids)


def _convert_id_columns(
    frame: DataFrame, ids: Collection[str], template: str
) -> DataFrame:
    id_columns = [
        name
        for name, data_type in frame.dtypes
        if name in ids and data_type == "string"
    ]
    if not id_columns:
        return frame
    return frame.withColumns(
        {name: expr(template.format(quoted(name))) for name in id_columns}
    )
