"""Keys, labels and audit stamps."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome labels of the trip occurrence codes: exact, case- and space-sensitive.
TRIP_OUTCOME_LABELS = {"VN": "Viagem Não Realizada", "VI": "Viagem Interrompida"}
TRIP_OUTCOME_DEFAULT = "Desconhecido"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Stable 64-bit surrogate key: XXH64 (seed 42) of the business key as text.

    The key is hashed as written, so ``'7'``, ``'007'`` and ``' 7 '`` differ;
    a NULL key hashes to 42.
    """
    return F.xxhash64(*[_col(c).cast("string") for c in cols])


def decode(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Exact code-to-label lookup; anything unmapped, NULL included, gets ``default``."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, label) if out is None else out.when(c == code, label))
    return F.lit(default) if out is None else out.otherwise(default)


def trip_outcome(c: Column | str) -> Column:
    """Outcome label of a trip occurrence code."""
    return decode(c, TRIP_OUTCOME_LABELS, TRIP_OUTCOME_DEFAULT)


def to_micros(at: datetime) -> int:
    """Epoch microseconds of an instant; a naive datetime is taken as UTC."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    delta = at - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(at: datetime | None) -> Column:
    """A timestamp literal for ``at`` (or the current time when None), time-zone safe."""
    if at is None:
        return F.current_timestamp()
    return F.timestamp_micros(F.lit(to_micros(at)))


def run_id_for(at: datetime) -> str:
    """Run id of an instant: ``yyyy-MM-ddTHH-mm-ssZ`` in UTC."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H-%M-%SZ")
