"""Land runs by replaying recorded API traffic, such as a gateway log, instead of calling the API.

The pages a run would have reached are determined by joins on narrow rows. Responses are never
synthesized: a request missing from the recording counts as a failure.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tideline.functions.times import timestamp_ntz_lit
from tideline.operators.filters import ExtractMode
from tideline.operators.joins import anti_join, semi_join
from tideline.plans.api_sync import Landing
from tideline.plans.landing import BY_RUN_DAY
from tideline.plans.loads import insert_new_rows
from tideline.session import checkpoint_df
from tideline.sinks.warehouse import Warehouse
from tideline.sources.client import RetryPolicy
from tideline.sources.requests import plan_requests
from tideline.sources.responses import PAGE_KEYS, summarize_responses
from tideline.sources.scans import tries, visited_pages
from tideline.sources.tenants import tenant_list
from tideline.spec import LoadMode, entity_specs, format_run_id

RUN_COLUMNS = ["run_at", "extract_mode"]
REQUEST_COLUMNS = [*RUN_COLUMNS, "entity", "tenant"]


def land_recording(
    recording: Landing,
    warehouse: Warehouse,
    manifest_df: DataFrame,
    environment: str,
    run_at: datetime | None = None,
    mode: ExtractMode | None = None,
    connections: int = 8,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Land responses to the planned requests of one or all runs in ``API_PAGES_<environment>``.

    At most ``connections`` tasks read the recorded bodies concurrently. Requests without a recorded
    response go to ``UNRECORDED_REQUESTS_<environment>``, and the pages where incomplete scans
    stopped go to ``STOPPED_SCANS_<environment>``. Reruns do not duplicate responses. Returns the
    landed table, in which ``try_no`` numbers each page's responses.
    """
    run_filter = col("run_at") == timestamp_ntz_lit(run_at) if run_at else lit(True)
    pages_df = recording.pages.filter(
        run_filter & (col("extract_mode") == mode.value if mode else True)
    )
    specs = entity_specs(manifest_df, LoadMode.HISTORY) + entity_specs(
        manifest_df, LoadMode.INSERT_ONLY
    )
    requests_df = plan_requests(
        tenant_list(recording.tenant_lists.filter(run_filter)), specs
    )
    planned_df = checkpoint_df(
        semi_join(
            requests_df.select(*REQUEST_COLUMNS),
            pages_df.select(*RUN_COLUMNS).distinct(),
        )
    )
    attempts_df = checkpoint_df(
        tries(semi_join(pages_df.coalesce(connections), planned_df), retry_policy)
    )

    summaries_df = checkpoint_df(summarize_responses(attempts_df))
    visited_df = visited_pages(summaries_df)
    unvisited_df = summaries_df.join(visited_df, PAGE_KEYS, "left_anti").select(
        "response_id"
    )
    stopped_scans_df = visited_df.filter(col("response_id").isNull()).select(
        *PAGE_KEYS, "origin.*"
    )
    unstarted_scans_df = anti_join(
        planned_df, summaries_df.select(*REQUEST_COLUMNS).distinct()
    )
    unrecorded_df = stopped_scans_df.join(
        summaries_df, PAGE_KEYS, "left_anti"
    ).unionByName(
        unstarted_scans_df.withColumn("page_skip", lit(0)), allowMissingColumns=True
    )

    table = f"API_PAGES_{environment}"
    load_id = f"{format_run_id(run_at) if run_at else 'every_run'}_{mode.value if mode else 'any_mode'}"
    warehouse.record(f"STOPPED_SCANS_{environment}", stopped_scans_df, load_id)
    warehouse.record(f"UNRECORDED_REQUESTS_{environment}", unrecorded_df, load_id)
    responses_df = anti_join(attempts_df, checkpoint_df(unvisited_df))
    if warehouse.exists(table):
        warehouse.widen(table, responses_df.schema)
    insert_new_rows(
        warehouse, table, responses_df, ["run_at", "response_id"], layout=BY_RUN_DAY
    )
    return warehouse.read(table)
