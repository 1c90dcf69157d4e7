"""Control-table operators: typed entity settings, claiming, outcomes and cursors.

The control table holds one wide row of settings and state per entity, keyed by
(ENTITY_ID, SOURCE_INSTANCE).  It is small (one row per remote table), whereas run outcomes
grow with every run; outcomes are therefore reduced per entity with partial aggregations
before they meet the control rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedway.functions import control as C
from feedway.functions.casts import trimmed

CONTROL_KEY = ["ENTITY_ID", "SOURCE_INSTANCE"]
ERROR_TEXT_LIMIT = 4000

# Nested task form accepted in TASK_JSON (one entity's full settings).
TASK_JSON_SCHEMA = (
    "struct<entity:struct<entity_id:string,source_instance:string,entity_name:string,"
    "source_type:string,pool_id:string,order_id:string,delta_enabled:string,business_keys:string>,"
    "source:struct<credential:string,response_format:string,"
    "selection:struct<start_date:string,filter:string>>,"
    "bronze:struct<archive:struct<enabled:string,overwrite:string,"
    "delete_source_blob_after_archive:string>>>"
)


def _not_blank(c: Column) -> Column:
    return c.isNotNull() & (trimmed(c) != "")


def normalized_settings(control: DataFrame) -> DataFrame:
    """Typed settings with defaults per control row, and why a row is rejected (or NULL)."""
    sel = C.selection_parsed("SELECTION_JSON")
    flat = {
        "SOURCE_ENTITY": C.text_setting("SOURCE_ENTITY"),
        "SOURCE_TYPE": F.coalesce(C.text_setting("SOURCE_TYPE"), F.lit("rest_api")),
        "RESPONSE_FORMAT": F.coalesce(C.text_setting("RESPONSE_FORMAT"), F.lit("atom_xml_v3")),
        "POOL_ID": C.int_setting("POOL_ID", 1),
        "ORDER_ID": C.int_setting("ORDER_ID", 1),
        "DELTA": C.bool_setting("DELTA_INDICATOR", False),
        "ARCHIVE_ENABLED": C.bool_setting("ARCHIVE_ENABLED", False),
        "ARCHIVE_OVERWRITE": C.bool_setting("ARCHIVE_OVERWRITE", True),
        "DELETE_AFTER_ARCHIVE": C.bool_setting("ARCHIVE_DELETE_SOURCE_AFTER", False),
        "BUSINESS_KEYS": C.key_list("KEY_COLUNS"),
        "START_DATE": C.selection_member(sel, "start_date"),
        "FILTER": C.selection_member(sel, "filter"),
    }
    flat_reason = (
        F.when(~(F.col("ENTITY_ID") > 0) | F.col("ENTITY_ID").isNull(), "entity_id")
        .when(~_not_blank(F.col("SOURCE_INSTANCE")), "source_instance")
        .when(~_not_blank(F.col("SOURCE_ENTITY")), "source_entity")
        .when(~_not_blank(F.col("SOURCE_CONNECTION_DETAILS")), "credential")
    )
    task = F.from_json(F.col("TASK_JSON"), TASK_JSON_SCHEMA)
    parsed = F.when(C.one_object(F.col("TASK_JSON")).isNotNull(), task)
    e, s, a = parsed.getField("entity"), parsed.getField("source"), parsed.getField("bronze").getField("archive")
    nested = {
        "SOURCE_ENTITY": C.text_setting(e.getField("entity_name")),
        "SOURCE_TYPE": F.coalesce(C.text_setting(e.getField("source_type")), F.lit("rest_api")),
        "RESPONSE_FORMAT": F.coalesce(C.text_setting(s.getField("response_format")), F.lit("atom_xml_v3")),
        "POOL_ID": C.int_setting(e.getField("pool_id"), 1),
        "ORDER_ID": C.int_setting(e.getField("order_id"), 1),
        "DELTA": C.bool_setting(e.getField("delta_enabled"), False),
        "ARCHIVE_ENABLED": C.bool_setting(a.getField("enabled"), False),
        "ARCHIVE_OVERWRITE": C.bool_setting(a.getField("overwrite"), True),
        "DELETE_AFTER_ARCHIVE": C.bool_setting(a.getField("delete_source_blob_after_archive"), False),
        "BUSINESS_KEYS": C.task_key_list(e.getField("business_keys")),
        "START_DATE": s.getField("selection").getField("start_date"),
        "FILTER": s.getField("selection").getField("filter"),
    }
    complete = parsed.isNotNull()
    for f in (e.getField("entity_id"), e.getField("source_instance"), e.getField("entity_name"),
              s.getField("credential")):
        complete = complete & _not_blank(f)
    uses_task = F.col("TASK_JSON").isNotNull()
    reason = F.when(uses_task, F.when(~complete, F.lit("task_json"))).otherwise(flat_reason)
    ok_task = uses_task & complete
    cols = [
        F.col("ENTITY_ID"),
        C.text_setting("SOURCE_INSTANCE").alias("SOURCE_INSTANCE"),
    ]
    for name in flat:
        cols.append(
            F.when(~uses_task, flat[name]).when(ok_task, nested[name]).alias(name)
        )
    cols.append(reason.alias("REJECT_REASON"))
    return control.select(*cols)


def flattened_settings(settings: DataFrame) -> DataFrame:
    """Accepted settings written back into the flat control-row form."""
    ok = settings.where(F.col("REJECT_REASON").isNull())
    return ok.select(
        "ENTITY_ID", "SOURCE_INSTANCE", "POOL_ID", "ORDER_ID",
        C.flag("DELTA").alias("DELTA_INDICATOR"),
        C.flag("ARCHIVE_ENABLED").alias("ARCHIVE_ENABLED"),
        C.flag("ARCHIVE_OVERWRITE").alias("ARCHIVE_OVERWRITE"),
        C.flag("DELETE_AFTER_ARCHIVE").alias("ARCHIVE_DELETE_SOURCE_AFTER"),
        C.joined_keys("BUSINESS_KEYS").alias("KEY_COLUNS"),
        C.selection_json(F.col("START_DATE"), F.col("FILTER")).alias("SELECTION_JSON"),
    )


def claim(
    control: DataFrame, instance: str, run_id: str, at: dt.datetime, status: int = 1,
    retry_failed: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Claim an instance's idle entities of ``status`` for a run.

    Returns the whole control table with the claimed rows marked (RUNNING_STATUS 1, the run
    id, the claim time) and the claimed rows in execution order (pool, order, entity).
    """
    idle = F.col("RUNNING_STATUS").isin([0, 2]) if retry_failed else (F.col("RUNNING_STATUS") == 0)
    claimed_now = (F.col("SOURCE_INSTANCE") == instance) & (F.col("STATUS_ID") == status) & idle
    claimed_now = F.coalesce(claimed_now, F.lit(False))
    stamp = F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    marked = control.withColumn("_claimed", claimed_now).select(
        *[
            (
                F.when(F.col("_claimed"), F.lit(1)).otherwise(F.col(c)).alias(c) if c == "RUNNING_STATUS"
                else F.when(F.col("_claimed"), F.lit(run_id)).otherwise(F.col(c)).alias(c) if c == "LAST_RUN_ID"
                else F.when(F.col("_claimed"), stamp).otherwise(F.col(c).cast("timestamp_ntz")).alias(c) if c == "UPDATED_AT"
                else F.col(c)
            )
            for c in control.columns
        ],
        "_claimed",
    )
    claimed = marked.where("_claimed").drop("_claimed").select(
        "*", C.int_setting("POOL_ID", 1).alias("_pool"), C.int_setting("ORDER_ID", 1).alias("_order")
    )
    w = Window.orderBy("_pool", "_order", "ENTITY_ID")
    claimed = claimed.withColumn("RUN_ORDER", F.row_number().over(w))
    return marked.drop("_claimed"), claimed


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per entity: the outcome to apply (latest finished, non-abandoned) and the last saved link."""
    applied = F.col("RUNNING_STATUS").isin([0, 2])
    order = F.struct("FINISHED_AT", "OUTCOME_ID")
    link_ok = (F.col("RUNNING_STATUS") == 0) & F.col("DELTA_URL").isNotNull() & (trimmed("DELTA_URL") != "")
    row = F.struct("RUNNING_STATUS", "RUN_GUID", "ERROR_MESSAGE", "FINISHED_AT", "AUDIT_ID")
    return outcomes.groupBy(*CONTROL_KEY).agg(
        F.max_by(row, F.when(applied, order)).alias("_applied"),
        F.max_by(F.struct("DELTA_URL", "AUDIT_ID"), F.when(link_ok, order)).alias("_link"),
    )


def apply_outcomes(control: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The control table with each entity's latest outcome written back; other columns kept."""
    return apply_outcomes_from_state(control, latest_outcomes(outcomes))


def apply_outcomes_from_state(control: DataFrame, per_entity: DataFrame) -> DataFrame:
    """As :func:`apply_outcomes`, from outcomes already reduced by :func:`latest_outcomes`."""
    j = control.join(per_entity, CONTROL_KEY, "left")
    a = F.col("_applied")
    has = a.isNotNull()
    error = F.when(a.getField("RUNNING_STATUS") == 2, F.substring(a.getField("ERROR_MESSAGE"), 1, ERROR_TEXT_LIMIT))
    new = {
        "RUNNING_STATUS": F.when(has, a.getField("RUNNING_STATUS")).otherwise(F.col("RUNNING_STATUS")),
        "LAST_RUN_ID": F.when(has, a.getField("RUN_GUID")).otherwise(F.col("LAST_RUN_ID")),
        "LAST_ERROR_MESSAGE": F.when(has, error).otherwise(F.col("LAST_ERROR_MESSAGE")),
        "UPDATED_AT": F.when(has, a.getField("FINISHED_AT")).otherwise(F.col("UPDATED_AT").cast("timestamp_ntz")),
        "SOURCE_DELTA_URL": F.coalesce(F.col("_link").getField("DELTA_URL"), F.col("SOURCE_DELTA_URL")),
    }
    return j.select(*[new[c].alias(c) if c in new else F.col(c) for c in control.columns])


def resume_points(control: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Where each entity resumes: its last saved delta link, else its configured URLs."""
    per_entity = latest_outcomes(outcomes).select(*CONTROL_KEY, "_link")
    j = control.join(per_entity, CONTROL_KEY, "left")
    link = F.col("_link").getField("DELTA_URL")
    delta_ok = _not_blank(F.col("SOURCE_DELTA_URL"))
    init_ok = _not_blank(F.col("SOURCE_URL_INIT"))
    resume = F.when(link.isNotNull(), link).when(delta_ok, F.col("SOURCE_DELTA_URL")).when(init_ok, F.col("SOURCE_URL_INIT"))
    return j.select(
        "ENTITY_ID", "SOURCE_INSTANCE",
        F.col("_link").getField("AUDIT_ID").alias("FROM_RUN"),
        resume.alias("RESUME_URL"),
        (link.isNull() & ~delta_ok & init_ok).alias("IS_INITIAL"),
    )


def _decoded(text: Column) -> Column:
    """Percent-decoded text; text with a bare '%' stays as it is."""
    return F.coalesce(F.try_url_decode(text), text)


def _query_pairs(query: Column) -> Column:
    """'&'-separated name=value pairs, percent-decoded, as array<struct<k,v>> in order."""
    parts = F.filter(F.split(query, "&"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            _decoded(F.substring_index(p, "=", 1)).alias("k"),
            _decoded(
                F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30)).otherwise(F.lit(""))
            ).alias("v"),
        ),
    )


def request_plans(control: DataFrame) -> DataFrame:
    """First request per entity: base URL, merged query parameters and the final URL."""
    delta_ok = _not_blank(F.col("SOURCE_DELTA_URL"))
    init_ok = _not_blank(F.col("SOURCE_URL_INIT"))
    base = F.when(delta_ok, F.col("SOURCE_DELTA_URL")).when(init_ok, F.col("SOURCE_URL_INIT"))
    sel = C.selection_parsed("SELECTION_JSON")
    bad = F.col("SELECTION_JSON").isNotNull() & sel.isNull()
    start = F.coalesce(C.selection_member(sel, "start_date"), F.lit(""))
    filt = F.replace(C.selection_member(sel, "filter"), F.lit("{start_date}"), start)
    base_query = F.regexp_extract(base, r"^[^?#]*\?([^#]*)", 1)
    pairs = F.concat(_query_pairs(base_query), F.coalesce(_query_pairs(filt), F.array().cast("array<struct<k:string,v:string>>")))
    # A name given twice keeps its last value: keep a pair only if no later pair has its name.
    last = F.filter(
        pairs,
        lambda p, i: ~F.exists(F.filter(pairs, lambda o, j: j > i), lambda o: o.getField("k") == p.getField("k")),
    )
    params = F.map_from_entries(last)
    encoded = F.array_join(
        F.transform(last, lambda p: F.concat(F.url_encode(p.getField("k")), F.lit("="), F.url_encode(p.getField("v")))), "&"
    )
    path = F.regexp_extract(base, r"^([^?#]*)", 1)
    url = F.when(F.size(last) > 0, F.concat(path, F.lit("?"), encoded)).otherwise(path)
    has_base = base.isNotNull()
    return control.select(
        "ENTITY_ID", "SOURCE_INSTANCE",
        base.alias("BASE"),
        F.when(has_base, params).alias("PARAMS"),
        F.when(has_base, url).alias("URL"),
        F.when(~has_base, "no url").when(bad, "bad selection").alias("ERROR"),
    )
