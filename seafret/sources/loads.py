"""High-water marks for incremental loads of the readings table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

_N_LONGS, _LEAST_ID = 2**64, -(2**63)


class LoadMark(NamedTuple):
    """A high-water mark: the maximum load time, maximum id and count of a set of readings."""

    load_micros: int
    reading_id: int = _LEAST_ID
    n_readings: int = 0

    @classmethod
    def of(cls, number: int) -> "LoadMark":
        """Decode a mark from its progress ``number``."""
        high_bits, n_readings = divmod(number, _N_LONGS)
        load_micros, unsigned_id = divmod(high_bits, _N_LONGS)
        return cls(load_micros, unsigned_id + _LEAST_ID, n_readings)

    @property
    def number(self) -> int:
        """The mark encoded as a progress number, which increases with every new reading."""
        unsigned_id = self.reading_id - _LEAST_ID
        return (self.load_micros * _N_LONGS + unsigned_id) * _N_LONGS + self.n_readings

    def including(self, new_readings: DataFrame) -> "LoadMark":
        """Return this mark advanced just enough to cover ``new_readings``."""
        aggregates = unix_micros(F.max("loaded_at")), F.max("reading_id"), count("*")
        load_micros, reading_id, n_new = new_readings.agg(*aggregates).first()
        if not n_new:
            return self
        return LoadMark(
            max(self.load_micros, load_micros),
            max(self.reading_id, reading_id),
            self.n_readings + n_new,
        )


def is_covered(number: int) -> Column:
    """Check that a reading's load time and id are both at or below the mark in ``number``."""
    mark = LoadMark.of(number)
    max_loaded_at = timestamp_micros(lit(mark.load_micros))
    return (col("loaded_at") <= max_loaded_at) & (col("reading_id") <= mark.reading_id)
