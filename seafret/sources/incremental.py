"""Partitioned tables that are updated incrementally, a few partitions at a time."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    current_timestamp,
    get,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from seafret import settings
from seafret.functions.clock import MINUTES_PER_DAY, WallClock, to_epoch_day
from seafret.functions.expressions import nested_literal, count_at_most, let
from seafret.functions.numbers import floor_div
from seafret.session import at_least, cached, compute_task_count
from seafret.sources.keys import KeySet, null_safe_join
from seafret.sources.tables import Table, Workspace

Resolver = Callable[[DataFrame], DataFrame]

# Compact a partition's small folders once appends bring its folder count to this threshold.
MAX_APPENDS = 32

_PARTITION_COLUMN = "part"
# A partition spans 1/64 of a day to 64 days, so the date range bounds the partition count.
_SLOTS_PER_DAY = 64
_MAX_PARTITION_WIDTH = 64 * _SLOTS_PER_DAY
# Concurrent partition writers per task. Spark only falls back to sorting rows above this limit.
_MAX_OPEN_FILES = 32


class IncrementalTable(Table):
    """A table range-partitioned by *position*, which combines a ``date`` and a ``slot`` (0-63).

    Updates look up keys only in the partitions of the incoming rows, so rows with the same key
    must have the same position. Partitions with replaced rows are rewritten; the others are
    appended to. A partition is split when it exceeds twice ``partitionRows``, so sparse data has
    many days per partition and dense data many partitions per day, regardless of arrival order.

    Updates may carry an increasing ``progress`` number, such as a micro-batch id. It is committed
    atomically with the rows, and updates at or below the committed number are skipped. This makes
    replays after a restart idempotent.
    """

    def __init__(self, workspace: Workspace, name: str, date: Column, slot: Column):
        super().__init__(workspace.spark, workspace.path(name))
        self._position = to_epoch_day(date) * _SLOTS_PER_DAY + coalesce(slot, lit(0))

    @property
    def progress(self) -> int | None:
        """The last committed progress number, if any."""
        return (self._versions.record() or {}).get("progress")

    def has_reached(self, progress: int | None) -> bool:
        """Return whether the update with this progress number is already committed."""
        committed = self.progress
        return progress is not None and committed is not None and committed >= progress

    @property
    def last_day(self) -> int | None:
        """The highest epoch day of any row ever written."""
        return (self._versions.record() or {}).get("last_day")

    def read_near(self, rows: DataFrame, days: int | None = 0) -> DataFrame:
        """Read partitions covering the slots of ``rows`` within ``days`` (any date if None)."""
        positions = self._census(rows)
        if days is None:
            blocks = {
                _parse_partition_start(name)
                // _MAX_PARTITION_WIDTH
                * _MAX_PARTITION_WIDTH
                for name in self._sizes()
            }
            slots = {position % _SLOTS_PER_DAY for position in positions}
            positions = [block + slot for block in blocks for slot in slots]
        offsets = (
            range(0, _MAX_PARTITION_WIDTH // _SLOTS_PER_DAY)
            if days is None
            else range(-days, days + 1)
        )
        nearby = {
            position + offset * _SLOTS_PER_DAY
            for position in positions
            for offset in offsets
        }
        return self._load(
            self._current(), _count_by_partition(Counter(nearby), self._cuts())
        )

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the distinct ``rows`` whose ``keys`` are not in the table yet."""
        if not self.exists():
            return rows.distinct()
        return null_safe_join(rows.distinct(), self.read_near(rows), keys, "left_anti")

    def append(self, rows: DataFrame, progress: int | None = None) -> None:
        """Append ``rows`` unless ``progress`` is already committed."""
        if not self.has_reached(progress):
            self._publish(rows, self._census(rows), progress)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        progress: int | None = None,
        as_stored: Resolver = lambda rows: rows,
    ) -> None:
        """Write ``as_stored(rows)``, replacing existing rows that match ``rows`` on ``keys``.

        Keys that ``as_stored`` filters out are deleted from the table.
        """
        if not self.exists():
            with cached(as_stored(rows)) as initial_df:
                self.append(initial_df, progress)
        elif not self.has_reached(progress):
            self._replace_matches(
                rows, keys, lambda matched_df: as_stored(rows), progress
            )

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        resolve: Resolver,
        progress: int | None = None,
    ) -> None:
        """Merge ``rows`` into the table on ``keys``, combining conflicting rows with ``resolve``.

        ``resolve`` must return one row per key and accept its own output as input.
        """
        if self.has_reached(progress):
            return
        updates_df = resolve(rows)
        if self.exists():
            self._replace_matches(
                updates_df,
                keys,
                lambda matched_df: resolve(updates_df.unionByName(matched_df)),
                progress,
            )
        else:
            self._publish(updates_df, self._census(rows), progress)

    def seed(self, rows: DataFrame, keys: Sequence[str], resolve: Resolver) -> None:
        """Run the initial ``merge`` in a single shuffle. ``keys`` must sort in position order.

        Range partitioning on them co-locates both a row's versions and a partition's rows.
        """
        n_keys = approx_count_distinct(xxhash64(*keys), rsd=0.1)
        counts = rows.groupBy(self._position).agg(count("*"), n_keys).collect()
        limit = settings.PARTITION_ROWS.of(self.spark)
        if any(n_rows > 2 * n_distinct + limit for _, n_rows, n_distinct in counts):
            # A skewed key may have too many versions for one task, so deduplicate first.
            rows = resolve(rows)
        position_counts = Counter({position: n_rows for position, n_rows, _ in counts})
        n_tasks = compute_task_count(self.spark, position_counts.total())
        # By default Spark sizes ranges by compressed bytes, far less than a sort needs in memory.
        repartition_args = (
            (n_tasks, *keys)
            if n_tasks > self.spark.sparkContext.defaultParallelism
            else keys
        )
        self._publish(
            resolve(rows.repartitionByRange(*repartition_args)),
            position_counts,
            None,
            in_order=True,
        )

    def _replace_matches(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        build_replacement: Resolver,
        progress: int | None,
    ) -> None:
        with cached(updates_df):
            record = self._current()
            added_counts = self._census(updates_df)
            update_keys = KeySet(updates_df, keys)
            candidates_df = self._load(
                record, _count_by_partition(added_counts, self._cuts())
            )
            with cached(update_keys.matches(candidates_df)) as matched_df:
                removed_counts = self._census(matched_df)
                replaced_keys = (
                    update_keys if update_keys.is_small else KeySet(matched_df, keys)
                )
                drop_matched = partial(
                    replaced_keys.others, together_by=[_PARTITION_COLUMN]
                )
                self._publish(
                    build_replacement(matched_df),
                    added_counts,
                    progress,
                    removed_counts,
                    drop_matched,
                )

    def _sizes(self) -> dict[str, dict[str, int]]:
        """Return approximate row counts by partition and folder."""
        return (self._versions.record() or {}).get("partitions", {})

    def _cuts(self) -> list[int]:
        """Return the start positions of the partitions created by splits."""
        return (self._versions.record() or {}).get("cuts", [])

    def _census(self, rows: DataFrame) -> Counter[int]:
        return Counter(dict(rows.groupBy(self._position).count().collect()))

    def _publish(
        self,
        rows: DataFrame,
        added_counts: Counter[int],
        progress: int | None,
        removed_counts: Counter[int] | None = None,
        drop_matched: Resolver = lambda df: df,
        in_order: bool = False,
    ) -> None:
        """Write and commit ``rows``, applying ``drop_matched`` to any rewritten existing rows."""
        sizes, cuts, removed_counts = (
            self._sizes(),
            self._cuts(),
            removed_counts or Counter(),
        )
        limit = settings.PARTITION_ROWS.of(self.spark)
        oversized = {
            name
            for name, n_rows in _count_by_partition(
                added_counts - removed_counts, cuts
            ).items()
            if n_rows + sum(sizes.get(name, {}).values()) > 2 * limit
            and _get_partition_name(_parse_partition_start(name) + 1, cuts) == name
        }
        partitions_to_rewrite = (
            oversized | _count_by_partition(removed_counts, cuts).keys()
        )
        folders_to_rewrite = {
            name: (
                folders
                if name in partitions_to_rewrite
                else _select_folders_to_compact(folders)
            )
            for name, folders in sizes.items()
        }
        rewrite_df = None
        if any(folders_to_rewrite.values()):
            rewrite_df = self._load(
                self._current() | {"partitions": folders_to_rewrite}, folders_to_rewrite
            )
            added_counts = added_counts + self._census(rewrite_df) - removed_counts
        oversized_counts = {
            pos: n
            for pos, n in added_counts.items()
            if _get_partition_name(pos, cuts) in oversized
        }
        cuts = sorted({*cuts, *_compute_range_boundaries(oversized_counts, limit)})

        # Rebalancing lets AQE split a skewed partition across tasks. Rewritten and pre-ordered rows
        # are already clustered by partition, so they do not need it.
        partition = let(
            self._position, lambda position: _partition_expr(position, cuts)
        )
        output_df = rows.withColumn(_PARTITION_COLUMN, partition)
        output_df = (
            output_df if in_order else output_df.hint("rebalance", _PARTITION_COLUMN)
        )
        if rewrite_df is not None:
            output_df = output_df.unionByName(
                drop_matched(rewrite_df.withColumn(_PARTITION_COLUMN, partition))
            )
        with at_least(
            output_df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            _MAX_OPEN_FILES,
        ):
            folder = self._write(output_df, "parquet", [_PARTITION_COLUMN])
        partitions = {
            name: {
                path: n_rows
                for path, n_rows in folders.items()
                if path not in folders_to_rewrite[name]
            }
            for name, folders in sizes.items()
        }
        written_counts = _count_by_partition(added_counts, cuts)
        for name in self._versions.subfolders(folder):
            partitions.setdefault(name, {})[f"{folder}/{name}"] = written_counts[name]
        days = [position // _SLOTS_PER_DAY for position in added_counts] + [
            self.last_day
        ]
        self._versions.publish(
            {
                "format": "parquet",
                "schema": rows.schema.jsonValue(),
                "cuts": cuts,
                "partitions": partitions,
                "last_day": max((day for day in days if day is not None), default=None),
                "progress": self.progress if progress is None else progress,
            }
        )


class Quarantine(IncrementalTable):
    """An append-only table of rejected input, range-partitioned by quarantine date."""

    def __init__(self, workspace: Workspace, name: str):
        super().__init__(workspace, name, WallClock("set_aside_at").date, lit(0))

    def append(self, rows: DataFrame, progress: int | None = None) -> None:
        """Append ``rows`` with the current timestamp as ``set_aside_at``."""
        super().append(rows.withColumn("set_aside_at", current_timestamp()), progress)

    def _census(self, rows: DataFrame) -> Counter[int]:
        # Each day is a single position and cannot be split, so skip the extra pass to count rows.
        return Counter()


def get_time_partitioned_table(
    workspace: Workspace, name: str, time_column: str = "timestamp"
) -> IncrementalTable:
    """Return a table range-partitioned by ``time_column``, so new batches touch few partitions."""
    clock = WallClock(time_column)
    slot = floor_div(clock.minute_of_day * _SLOTS_PER_DAY, MINUTES_PER_DAY)
    return IncrementalTable(workspace, name, clock.date, slot)


def get_station_day_table(workspace: Workspace, name: str) -> IncrementalTable:
    """Return a table partitioned by ``local_date`` and a hash bucket of ``station_id``."""
    slot = pmod(xxhash64("station_id"), lit(_SLOTS_PER_DAY))
    return IncrementalTable(workspace, name, col("local_date"), slot)


def get_request_table(workspace: Workspace, name: str) -> IncrementalTable:
    """Return a table partitioned by ``received_at``, which all deliveries of a request share."""
    return get_time_partitioned_table(workspace, name, "received_at")


def _get_partition_name(position: int, cuts: Sequence[int]) -> str:
    """Return the partition name for ``position``. Partitions are named by their start position."""
    index = bisect_right(cuts, position)
    return f"{_PARTITION_COLUMN}={max([position // _MAX_PARTITION_WIDTH * _MAX_PARTITION_WIDTH, *cuts[index - 1 : index]])}"


def _partition_expr(position: Column, cuts: Sequence[int]) -> Column:
    lower_bound = get(
        nested_literal(cuts, "array<bigint>"),
        count_at_most(cuts, "bigint", position) - 1,
    )
    return greatest(position - pmod(position, lit(_MAX_PARTITION_WIDTH)), lower_bound)


def _parse_partition_start(name: str) -> int:
    return int(name.partition("=")[2])


def _count_by_partition(
    position_counts: Counter[int], cuts: Sequence[int]
) -> Counter[str]:
    totals = Counter()
    for position, n_rows in position_counts.items():
        totals[_get_partition_name(position, cuts)] += n_rows
    return totals


def _compute_range_boundaries(
    position_counts: dict[int, int], limit: int
) -> Iterable[int]:
    """Yield boundaries so that each range has at most ``limit`` rows or is a single position."""
    range_size = 0
    for position, n_rows in sorted(position_counts.items()):
        if range_size + n_rows > limit:
            yield position
            range_size = 0
        range_size += n_rows
        if n_rows > limit:
            yield position + 1
            range_size = 0


def _select_folders_to_compact(sizes: dict[str, int]) -> list[str]:
    """Return the folders to compact once a partition has at least ``MAX_APPENDS`` of them.

    The largest folder is excluded repeatedly while it has more rows than the rest combined.
    """
    folders = sorted(sizes, key=sizes.get) if len(sizes) >= MAX_APPENDS else []
    while len(folders) > 2 and 2 * sizes[folders[-1]] > sum(map(sizes.get, folders)):
        folders.pop()
    return folders
