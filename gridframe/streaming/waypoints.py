"""Running counts over a stream of waypoints.

The steps seen for each path are tracked in bitmaps. This deduplicates rows however late they
arrive, with one state row per path rather than one per waypoint.
"""

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.bitsets import WORD_BITS, word_index
from gridframe.functions.sql import floor_to, sql_list, aliased_columns
from gridframe.functions.squares import IS_ENTRANCE, IS_EXIT
from gridframe.operators.paths import PATH_KEY
from gridframe.operators.positions import build_position_bitmaps
from gridframe.operators.sieves import sifted
from gridframe.operators.validation import MAZE_KEY
from gridframe.operators.walks import find_mismatches, find_mismatch_candidates
from gridframe.runtime import materialize
from gridframe.sources.tables import SCHEMAS
from gridframe.stores.batch_tables import BatchTable, KeyedTable
from gridframe.stores.sorted_tables import (
    build_pushdown_filter,
    build_repeated_key_filter,
    get_or_create_sorted_copy,
)
from gridframe.streaming.job import StreamJob
from gridframe.streaming.rollup import RollupJob

_HOUR_MICROS = 60 * 60 * 10**6

_WORD_KEY = [*PATH_KEY, "word"]
_FOREIGN_COUNT_AGGS = {
    "n_waypoints": "sum(bit_count(present))",
    "n_foreign": "sum(bit_count(mismatched))",
    "n_foreign_paths": "count(DISTINCT if(mismatched != 0, path_id, NULL))",
}


class HourlyActivity(RollupJob):
    """Counts waypoints, paths, and entrance and exit visits per maze and UTC hour of event time."""

    group_key = ["maze_id", "hour_start"]
    part_key = [*group_key, "path_id", "word"]
    part_schema = """
        maze_id bigint, hour_start timestamp, path_id bigint, word bigint,
        present bigint, at_entrance bigint, at_exit bigint"""
    result_schema = """
        maze_id bigint, hour_start timestamp,
        n_waypoints bigint, n_paths bigint, n_at_entrance bigint, n_at_exit bigint"""

    def transform(self, stream: DataFrame) -> DataFrame:
        hour_start = (
            f"timestamp_micros({floor_to('unix_micros(visited_at)', _HOUR_MICROS)})"
        )
        with_hour = stream.filter("visited_at IS NOT NULL").select(
            "*", *aliased_columns(hour_start=hour_start)
        )
        keys = [*self.group_key, "path_id"]
        return build_position_bitmaps(
            with_hour, keys, "step", at_entrance=IS_ENTRANCE, at_exit=IS_EXIT
        )

    def roll_up(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(self.group_key).agg(
            *aliased_columns(
                n_waypoints="sum(bit_count(present))",
                n_paths="count(DISTINCT path_id)",
                n_at_entrance="sum(bit_count(at_entrance))",
                n_at_exit="sum(bit_count(at_exit))",
            )
        )


class ForeignWaypoints(StreamJob):
    """Quarantines waypoints that do not match a square of their maze, and counts them per maze.

    Each batch looks up only the squares it references, in a sorted copy of the mazes, and only the
    paths it references, in the bitmaps of previously seen steps. Its count deltas are then added
    to the stored totals, so a high-volume maze's earlier waypoints are never rescanned.
    """

    def __init__(self, spark: SparkSession, folder: str, cells: DataFrame):
        super().__init__(spark, folder)
        self._cells = get_or_create_sorted_copy(
            cells, ["maze_id", "pos"], f"{folder}/sorted_cells"
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['waypoints']}, reason string"
        )
        bitmap_schema = "maze_id bigint, path_id bigint, word bigint, present bigint, mismatched bigint"
        self._steps = KeyedTable(spark, f"{folder}/parts", bitmap_schema, _WORD_KEY)
        counts_schema = sql_list(
            f"{name} bigint" for name in (*MAZE_KEY, *_FOREIGN_COUNT_AGGS)
        )
        self._counts = KeyedTable(spark, f"{folder}/results", counts_schema, MAZE_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        paths = batch_df.select(PATH_KEY).distinct()
        stored_bitmaps = materialize(
            self._steps.read(batch_id, build_pushdown_filter(paths))
        )
        self.quarantine.write(self._new_mismatches(batch_df, stored_bitmaps), batch_id)

        flagged = batch_df.unionByName(
            self.quarantine.read([batch_id]), allowMissingColumns=True
        )
        batch_bitmaps = build_position_bitmaps(
            flagged, PATH_KEY, "step", mismatched="reason IS NOT NULL"
        )
        all_bitmaps = batch_bitmaps.selectExpr("*", "true AS is_touched").unionByName(
            stored_bitmaps, allowMissingColumns=True
        )
        merge_aggs = aliased_columns(
            present="bit_or(present)",
            mismatched="bit_or(mismatched)",
            is_touched="any(is_touched)",
        )
        merged_bitmaps = materialize(all_bitmaps.groupBy(_WORD_KEY).agg(*merge_aggs))
        self._steps.upsert(
            merged_bitmaps.filter("is_touched").drop("is_touched"), batch_id
        )

        mazes = paths.select(MAZE_KEY).distinct()
        deltas = _aggregate_signed_counts(merged_bitmaps, 1).union(
            _aggregate_signed_counts(stored_bitmaps, -1)
        )
        by_maze = deltas.union(
            self._counts.read(batch_id, build_pushdown_filter(mazes))
        ).groupBy(MAZE_KEY)
        totals = by_maze.agg(
            *aliased_columns(**{name: f"sum({name})" for name in _FOREIGN_COUNT_AGGS})
        )
        self._counts.upsert(materialize(totals.join(mazes, MAZE_KEY)), batch_id)

    def report(self) -> DataFrame:
        return self._counts.read()

    def _new_mismatches(
        self, waypoints: DataFrame, stored_bitmaps: DataFrame
    ) -> DataFrame:
        cells = self._cells.filter(build_repeated_key_filter(_squares(waypoints)))
        candidates = materialize(find_mismatch_candidates(waypoints, cells))
        mismatches = find_mismatches(
            candidates, sifted(cells, _squares(candidates).distinct())
        )
        with_word_index = mismatches.selectExpr("*", f"{word_index('step')} AS word")
        is_new = f"getbit(coalesce(present, 0), int(pmod(step, {WORD_BITS}))) = 0"
        return (
            with_word_index.join(stored_bitmaps, _WORD_KEY, "left")
            .filter(is_new)
            .select(mismatches.columns)
        )


def _squares(waypoints: DataFrame) -> DataFrame:
    return waypoints.filter("idx IS NOT NULL").selectExpr("maze_id", "idx AS pos")


def _aggregate_signed_counts(bitmaps: DataFrame, sign: int) -> DataFrame:
    signed_aggs = {
        name: f"{sign} * {expr}" for name, expr in _FOREIGN_COUNT_AGGS.items()
    }
    return bitmaps.groupBy(MAZE_KEY).agg(*aliased_columns(**signed_aggs))
