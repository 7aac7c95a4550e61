"""The whole chain from raw inputs to the published files, as one job that can be resumed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.geometry import to_wkt
from homeground.operators.checks import require_checks_passed
from homeground.operators.joins import hint_shuffle_join
from homeground.plans import boundaries, exports, home_values, survey
from homeground.plans.affordability import write_raw_ratios
from homeground.plans.layers import (
    METRO_ATTRIBUTES,
    PLACE_ATTRIBUTES,
    assign_metros,
    read_metros,
    read_places,
    read_water,
)
from homeground.plans.maps import write_map_layer
from homeground.plans.quality import (
    NATIONAL_EXPECTATIONS,
    Expectations,
    build_land_report,
    build_release_report,
    build_rollup_report,
)
from homeground.plans.ratios import (
    CLASSIFIED_SCHEMA,
    classify_ratios,
    compute_raw_ratios,
)
from homeground.session import run_concurrently
from homeground.sinks.geoparquet import write_geoparquet
from homeground.sinks.output import PUBLISHED_MARKER, Output
from homeground.sources.stored import read_csv, read_geoparquet, read_parquet
from homeground.sources.tables import fingerprint_table_files, read_table

RUNS_DATASET = "refresh_runs"
REPORT_SCHEMA = "stage string, check_name string, observed double, passed boolean"


class Refresh:
    """The stages of a refresh. They pass data on only through published datasets."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: Output, expect: Expectations
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output = output
        self.expect = expect

    def roll_up_values(self) -> None:
        values, lines = (
            read_table(self.spark, self.data_dir, name)
            for name in ("block_values", "block_crosswalk")
        )
        run_concurrently(
            self.spark,
            lambda: home_values.write_place_values(self.output, values, lines),
            lambda: home_values.write_tract_values(self.output, values),
        )

    def tidy_survey(self) -> None:
        responses = read_table(self.spark, self.data_dir, "survey_responses")
        survey.write_survey_tables(self.output, responses, *survey.SURVEY_TABLES)

    def prepare_boundaries(self) -> None:
        places, metros, water = (
            read(self.spark, self.data_dir)
            for read in (read_places, read_metros, read_water)
        )
        run_concurrently(
            self.spark,
            lambda: boundaries.write_land_layer(self.output, places, water),
            lambda: boundaries.write_metro_layer(self.output, metros),
        )

    def compute_ratios(self) -> None:
        land = read_geoparquet(
            self.output.current("place_land_boundaries"), PLACE_ATTRIBUTES
        )
        metros = read_geoparquet(
            self.output.current("metro_boundaries"), METRO_ATTRIBUTES
        )
        incomes, values = (
            read_csv(self.output.current(table.dataset), table.schema)
            for table in survey.SURVEY_TABLES
        )
        ratios = compute_raw_ratios(
            assign_metros(land, metros), incomes, values, self._place_values()
        )
        ratios = write_raw_ratios(self.output, ratios)
        layer = classify_ratios(ratios).join(
            hint_shuffle_join(self._stored_land("geometry binary")), "place_2020_id"
        )
        self.output.publish("place_affordability", layer, write_geoparquet)

    def check(self) -> None:
        tracts = read_csv(
            self.output.current("tract_home_values"), home_values.TRACT_VALUES_SCHEMA
        )
        conflicts = read_parquet(
            self.output.current("place_name_conflicts"),
            home_values.NAME_CONFLICTS_SCHEMA,
        )
        landless = read_parquet(
            self.output.current("places_without_land"), boundaries.LANDLESS_SCHEMA
        )
        faults = self._stored_land("fault string").withColumn("has_shape", F.lit(True))
        released = read_parquet(
            self.output.current("place_affordability"), CLASSIFIED_SCHEMA
        )
        released = released.join(faults, "place_2020_id", "left")
        reports = (
            build_rollup_report(
                self._place_values(), tracts, conflicts, self.expect
            ).selectExpr("'roll-ups' AS stage", "*"),
            build_land_report(faults, landless).selectExpr(
                "'boundaries' AS stage", "*"
            ),
            build_release_report(released, self.expect).selectExpr(
                "'release' AS stage", "*"
            ),
        )
        self.output.publish("stage_checks", reduce(DataFrame.unionByName, reports))

    def publish(self) -> None:
        layer = self.classified()
        run_concurrently(
            self.spark,
            lambda: write_map_layer(
                self.output, exports.write_geojson_export(self.output, layer)
            ),
            lambda: exports.write_shapefile_export(self.output, layer),
            lambda: exports.write_dictionary(self.output, layer),
        )

    def classified(self) -> DataFrame:
        return read_geoparquet(
            self.output.current("place_affordability"), CLASSIFIED_SCHEMA
        )

    def _stored_land(self, column: str) -> DataFrame:
        """One column of the land layer as it is stored. Its shapes were validated when it was written."""
        return read_parquet(
            self.output.current("place_land_boundaries"),
            f"place_2020_id string, {column}",
        )

    def _place_values(self) -> DataFrame:
        return read_csv(
            self.output.current("place_home_values"), home_values.PLACE_VALUES_SCHEMA
        )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stop_on_failed_checks: bool = False,
    start_over: bool = False,
    expect: Expectations = NATIONAL_EXPECTATIONS,
) -> DataFrame:
    """Run every stage from the raw inputs to the published files, on the places' thinned land.

    If the last run in `output_dir` did not finish, those of its finished stages are skipped whose input
    files and earlier stages are still the same, unless `start_over` is set. With `stop_on_failed_checks`
    a failed check raises `ChecksFailed` before anything is exported.
    """
    output = Output.at(spark, output_dir)
    refresh = Refresh(spark, data_dir, output, expect)
    earlier = output.attempts(RUNS_DATASET)
    resume = earlier and not earlier[-1].has(PUBLISHED_MARKER) and not start_over
    run = earlier[-1] if resume else output.next_version(RUNS_DATASET)
    if not resume:
        run.write("started")

    def once(stage: Callable[[], None], *inputs: str) -> str:
        """Run a stage unless its last attempt finished on these inputs; give the name of the attempt that counts."""
        record = "\n".join(inputs).encode()
        attempts = Output(run).attempts(stage.__name__)
        if (
            attempts
            and attempts[-1].has(PUBLISHED_MARKER)
            and attempts[-1].read("inputs") == record
        ):
            return attempts[-1].uri
        attempt = Output(run).next_version(stage.__name__)
        attempt.write("inputs", record)
        stage()
        attempt.write(PUBLISHED_MARKER)
        return attempt.uri

    def once_on_tables(stage: Callable[[], None], *tables: str) -> str:
        return once(stage, fingerprint_table_files(spark, data_dir, tables))

    independent = {
        refresh.prepare_boundaries: [
            "place_shapes",
            "cbsa_shapes",
            "water_shapes",
            "county_list",
        ],
        refresh.roll_up_values: ["block_values", "block_crosswalk"],
        refresh.tidy_survey: ["survey_responses"],
    }
    prepared = run_concurrently(
        spark,
        *(
            partial(once_on_tables, stage, *tables)
            for stage, tables in independent.items()
        ),
    )
    ratios = once(refresh.compute_ratios, *prepared)
    if stop_on_failed_checks:
        refresh.check()
        require_checks_passed(
            read_parquet(output.current("stage_checks"), REPORT_SCHEMA)
        )
        once(refresh.publish, ratios)
    else:
        run_concurrently(spark, partial(once, refresh.publish, ratios), refresh.check)
    run.write(PUBLISHED_MARKER)
    return refresh.classified().withColumn("wkt", to_wkt("geometry")).drop("geometry")


JOBS = (full_refresh,)
