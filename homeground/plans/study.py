"""Intermediate tables shared across jobs, from raw inputs to classified places."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from homeground.functions.ids import parent_id
from homeground.operators.joins import Colocation, hint_shuffle_join
from homeground.operators.neighbourhoods import Neighbourhoods
from homeground.operators.stacks import with_geometry_group
from homeground.plans.home_values import (
    join_blocks_to_places,
    deduplicate_crosswalk,
    place_medians,
    with_ids,
)
from homeground.plans.layers import (
    PLACE_COLUMN_MAPPING,
    assign_metros,
    read_metros,
    read_places,
)
from homeground.plans.ratios import (
    classify_ratios,
    filter_mappable_places,
    compute_raw_ratios,
)
from homeground.plans.survey import (
    HOME_VALUES,
    INCOMES,
    get_latest_estimates,
    validate_responses,
)
from homeground.session import checkpoint, run_concurrently
from homeground.sources.tables import read_table

_shared_studies: ContextVar[dict[tuple[SparkSession, str], Study]] = ContextVar(
    "shared_studies"
)


@contextmanager
def sharing_first_steps() -> Iterator[None]:
    """Reuse intermediate tables across jobs run in this context. Inputs must not change while it is active."""
    token = _shared_studies.set({})
    try:
        yield
    finally:
        _shared_studies.reset(token)


class Study:
    """Lazily computed, cached tables derived from one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self._by_tract_lock = threading.Lock()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Study:
        """Create a study, or reuse the one cached for `data_dir` when inside `sharing_first_steps`."""
        return _shared_studies.get({}).setdefault(
            (spark, data_dir), cls(spark, data_dir)
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def places(self) -> DataFrame:
        return self.table("place_shapes").withColumnsRenamed(PLACE_COLUMN_MAPPING)

    @cached_property
    def metros(self) -> DataFrame:
        return read_metros(self.spark, self.data_dir)

    @property
    def by_tract(self) -> Colocation:
        """Co-partitioning of block values and the crosswalk by tract, so a place's blocks span few partitions."""
        with self._by_tract_lock:  # Concurrent steps access this property from multiple threads.
            return self._by_tract

    @cached_property
    def _by_tract(self) -> Colocation:
        block_values = self.table("block_values")
        crosswalk = with_ids(self.table("block_crosswalk"))
        return Colocation.of(parent_id("block_2020", "tract"), block_values, crosswalk)

    @cached_property
    def matched(self) -> DataFrame:
        """Block values joined to their named place. Crosswalk deduplication and the join share one shuffle."""

        def join_to_places(block_values: DataFrame, crosswalk: DataFrame) -> DataFrame:
            return join_blocks_to_places(
                block_values, deduplicate_crosswalk(crosswalk)
            ).drop("block_2020", "pop20")

        return checkpoint(
            self.by_tract.run(
                join_to_places,
                self.table("block_values"),
                with_ids(self.table("block_crosswalk")),
            )
        )

    @cached_property
    def place_values(self) -> DataFrame:
        return checkpoint(place_medians(self.matched))

    @cached_property
    def estimates(self) -> DataFrame:
        return checkpoint(
            get_latest_estimates(validate_responses(self.table("survey_responses")))
        )

    @property
    def incomes(self) -> DataFrame:
        return INCOMES.pick(self.estimates)

    @property
    def survey_values(self) -> DataFrame:
        return HOME_VALUES.pick(self.estimates)

    @cached_property
    def assignment(self) -> DataFrame:
        return checkpoint(
            assign_metros(read_places(self.spark, self.data_dir), self.metros)
        )

    @cached_property
    def stacks(self) -> DataFrame:
        """Places with a `stack` group ID, shared by all places with identical geometry."""
        return checkpoint(
            with_geometry_group(self.places.select("place_2020_id", "geometry"))
        )

    @cached_property
    def neighbourhoods(self) -> Neighbourhoods:
        return Neighbourhoods.of(self.places, "place_2020_id")

    @cached_property
    def ratios(self) -> DataFrame:
        run_concurrently(
            self.spark,
            lambda: self.assignment,
            lambda: self.place_values,
            lambda: self.estimates,
        )
        return checkpoint(
            compute_raw_ratios(
                self.assignment, self.incomes, self.survey_values, self.place_values
            )
        )

    @cached_property
    def classified(self) -> DataFrame:
        return classify_ratios(self.ratios)

    @cached_property
    def mapped(self) -> DataFrame:
        return filter_mappable_places(self.classified)

    def with_shapes(self, df: DataFrame) -> DataFrame:
        """Join each place's full geometry. Call this last to keep geometries out of earlier joins."""
        return df.join(
            hint_shuffle_join(self.places.select("place_2020_id", "geometry")),
            "place_2020_id",
        )
