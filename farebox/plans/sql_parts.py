"""Shared fragments of the DuckDB reference SQL."""


def whole(col: str) -> str:
    """Text trimmed, read as a number and rounded half away from zero; else NULL."""
    return f"TRY_CAST(round(TRY_CAST(trim({col}) AS DOUBLE)) AS BIGINT)"
