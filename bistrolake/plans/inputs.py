"""Input tables in a data directory and the layers derived from them."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators import curation, extraction, paging
from bistrolake.sources.readers import read_input
from bistrolake.sources.scratch import materialize


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded job inputs. Spark prunes any columns that a job does not use."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def raw(self) -> DataFrame:
        """The history of listing snapshots."""
        return self._read("raw_listings")

    @cached_property
    def pages(self) -> DataFrame:
        """The logged search responses not yet loaded into the raw history."""
        return self._read("search_pages")

    @cached_property
    def anchors(self) -> DataFrame:
        """The neighborhood circles to search."""
        return self._read("anchors")

    @cached_property
    def requests(self) -> DataFrame:
        """The logged requests to show a restaurant on the map."""
        return self._read("locate_requests")

    @cached_property
    def aliases(self) -> DataFrame:
        """The manually maintained mapping from cleaned to canonical city names."""
        return self._read("city_aliases")

    @cached_property
    def known_cities(self) -> DataFrame:
        """The manually maintained list of accepted cities."""
        return self._read("known_cities")

    @cached_property
    def searches(self) -> DataFrame:
        """The saved search filters."""
        return self._read("saved_searches")

    @cached_property
    def staged(self) -> DataFrame:
        """The latest snapshot of each listing, with a cleaned city name."""
        return curation.stage_listings(self.raw)

    @cached_property
    def dimension(self) -> DataFrame:
        """The restaurant dimension. Duplicate alias keys fan out to multiple rows per listing."""
        return curation.dimension_from_raw(self.raw, self.aliases)

    @cached_property
    def restaurants(self) -> DataFrame:
        """The dimension deduplicated to one row per listing, keeping the city that sorts first."""
        return curation.dimension_from_raw(
            self.raw, curation.deduplicate_aliases(self.aliases)
        )

    @cached_property
    def listings(self) -> DataFrame:
        """One scored row per active listing, without city cleaning or alias mapping."""
        return curation.current_listings(self.raw)

    @cached_property
    def unloaded(self) -> DataFrame:
        """The raw rows that loading the response log would append to the history."""
        cells = paging.replay_paging(self.pages)
        accepted_runs = materialize(
            paging.assess_runs(cells).filter("verdict = 'accepted'")
        )
        first_seq = extraction.next_ingest_seq(self.raw)
        return extraction.build_raw_rows(self.pages, cells, accepted_runs, first_seq)

    def _read(self, table_name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table_name)
