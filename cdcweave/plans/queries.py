"""Ready-made jobs over a folder of landed tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet table per landed input (``feed_pages``,
``registry_pages``, ``catalogue_pulls``, ``tenant_pulls``) and per prior
lake state (``change_cursor``, ``change_audit``, ``user_dim``). Nothing is
collected: callers decide whether to write, show or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.operators import audit as audit_ops
from cdcweave.operators import progress as prog
from cdcweave.operators import reports as rep
from cdcweave.operators.merge import DELETED, INSERTED, REVIVED, UNCHANGED, UPDATED
from cdcweave.operators.shred import (
    SHRED_CHANGES_COLUMNS,
    catalogue_entities as shred_catalogue_entities,
    page_metadata as shred_page_metadata,
    page_validation as shred_page_validation,
    registry_entries as shred_registry_entries,
    registry_page_metadata,
    shred_changes as shred_typed_changes,
)
from cdcweave.plans import catalogue as cat
from cdcweave.plans.stream import (
    MERGE_COLUMNS,
    capture_long,
    data_cols,
    change_entries,
    page_winners,
    replay_long,
    stage_long,
    table_view,
)
from cdcweave.sources import Landed
from cdcweave.specs import CATALOGUE_SPECS, STREAM_SPECS, spec_by_table

USER = spec_by_table(STREAM_SPECS, "user")
#: Columns the stream winners carry (the same list everywhere, so equal shuffles are shared).
MERGE_KEEP = MERGE_COLUMNS + data_cols(STREAM_SPECS[0])
RULE_TABLES = ("llm_access_rule", "mcp_access_rule")


def _stored_users(L: Landed) -> dict[str, DataFrame]:
    return {"user": L.user_dim}


# ---------------------------------------------------------------- shredding

def shred_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every distinct landed change page, typed, with both payloads."""
    return shred_typed_changes(Landed(spark, root).feed_pages).select(*SHRED_CHANGES_COLUMNS)


def page_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Paging fields of every distinct status-200 change page."""
    return shred_page_metadata(Landed(spark, root).feed_pages).select(
        "fetch_id", "customer_id", "tenant_id", "start_offset", "next_offset", "has_more", "entries",
        "progressed")


def page_validation(spark: SparkSession, root: str) -> DataFrame:
    """Landed change pages that are unusable, with the reason."""
    return shred_page_validation(Landed(spark, root).feed_pages)


def registry_entries(spark: SparkSession, root: str) -> DataFrame:
    """Typed registry rows of all landed registry pages."""
    return shred_registry_entries(Landed(spark, root).registry_pages).select(
        "fetch_id", "cycle_no", "seq", "customer_id", "tenant_id", "last_change_id")


def catalogue_entities(spark: SparkSession, root: str) -> DataFrame:
    """Typed global catalogue entities, one per body value."""
    return shred_catalogue_entities(Landed(spark, root).catalogue_pulls)


def envelope_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Change entries the audit cannot take (missing id, type or action)."""
    return audit_ops.envelope_rejects(shred_typed_changes(Landed(spark, root).feed_pages))


def entity_types_present(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entity types in the landed feed, with entry and page counts."""
    e = rep.distinct_entries(change_entries(Landed(spark, root).feed_pages).where(
        F.col("entity_type").isNotNull()), ["entity_type"])
    return e.groupBy("entity_type").agg(F.count(F.lit(1)).alias("entries"),
                                        F.count_distinct("fetch_id").alias("pages"))


def staged_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """USER entries routed, mapped and cast, with normalized tombstones."""
    staged = stage_long(change_entries(Landed(spark, root).feed_pages), (USER,))
    return staged.select("fetch_id", "position", "customer_id", "change_id", F.col("k0").alias("user_id"),
                         F.col("d0").alias("name"), "action", "is_tombstone").dropDuplicates(
        ["fetch_id", "position"])


def last_event_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The winning USER entry per page and (customer, key), with its group size."""
    w = page_winners(stage_long(change_entries(Landed(spark, root).feed_pages), (USER,)), USER,
                     with_group_size=True)
    return w.select("fetch_id", "customer_id", F.col("k0").alias("user_id"), "position", "change_id",
                    "group_size")


# ---------------------------------------------------------------- dimensions

def capture_users(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension: user_dim with every landed change page merged in order."""
    L = Landed(spark, root)
    return table_view(capture_long(change_entries(L.feed_pages), (USER,), _stored_users(L)), USER)


def capture_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """The workspace dimension built from the landed feed, starting empty."""
    spec = spec_by_table(STREAM_SPECS, "workspace")
    return table_view(capture_long(change_entries(Landed(spark, root).feed_pages), (spec,)), spec)


def capture_groups(spark: SparkSession, root: str) -> DataFrame:
    """The user-group dimension built from the landed feed, starting empty."""
    spec = spec_by_table(STREAM_SPECS, "group")
    return table_view(capture_long(change_entries(Landed(spark, root).feed_pages), (spec,)), spec)


def capture_access_rules(spark: SparkSession, root: str) -> DataFrame:
    """Both access-rule dimensions (RULE entries split by ruleType), long form."""
    specs = tuple(spec_by_table(STREAM_SPECS, t) for t in RULE_TABLES)
    long = capture_long(change_entries(Landed(spark, root).feed_pages), specs)
    return long.select("table_name", "customer_id", F.col("k0").alias("rule_id"), F.col("d0").alias("name"),
                       "is_deleted")


def stream_dimensions(spark: SparkSession, root: str, max_cycle: int | None = None) -> DataFrame:
    """All five stream dimensions in long form (table_name, customer_id, entity_id, name, is_deleted)."""
    L = Landed(spark, root)
    feed = L.feed_pages if max_cycle is None else L.feed_pages.where(F.col("cycle_no") <= max_cycle)
    long = capture_long(change_entries(feed), STREAM_SPECS, _stored_users(L))
    return long.select("table_name", "customer_id", F.col("k0").alias("entity_id"), F.col("d0").alias("name"),
                       "is_deleted")


def point_in_time_users(spark: SparkSession, root: str, as_of_cycle: int = 15) -> DataFrame:
    """The user dimension as it stood at the end of poll cycle ``as_of_cycle``."""
    L = Landed(spark, root)
    feed = L.feed_pages.where(F.col("cycle_no") <= as_of_cycle)
    return table_view(capture_long(change_entries(feed), (USER,), _stored_users(L)), USER)


def poison_rows(spark: SparkSession, root: str) -> DataFrame:
    """Winning events that cannot be merged, per stream table, with the reason."""
    w = page_winners(stage_long(change_entries(Landed(spark, root).feed_pages), STREAM_SPECS), STREAM_SPECS[0],
                     keep=MERGE_KEEP)
    return w.where(F.col("reject_reason").isNotNull()).select(
        "table_name", "fetch_id", "position", "customer_id", F.col("k0").alias("entity_key"),
        F.col("reject_reason").alias("reason"))


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Real row transitions per stream table, plus the winners skipped as poison."""
    L = Landed(spark, root)
    entries = change_entries(L.feed_pages)
    r = replay_long(entries, STREAM_SPECS, _stored_users(L))
    c = F.col("change")
    counts = r.groupBy("table_name").agg(
        F.count_if(c == INSERTED).alias("inserted"),
        F.count_if((c == UPDATED) | (c == REVIVED)).alias("updated"),
        F.count_if(c == DELETED).alias("deleted"))
    w = page_winners(stage_long(entries, STREAM_SPECS), STREAM_SPECS[0], keep=MERGE_KEEP)
    skipped = w.groupBy("table_name").agg(F.count_if(F.col("reject_reason").isNotNull()).alias("skipped"))
    names = L.spark.createDataFrame([(s.table,) for s in STREAM_SPECS], "table_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(counts, "table_name", "left").join(skipped, "table_name", "left").select(
        "table_name", *[F.coalesce(n, zero).alias(n) for n in ("inserted", "updated", "deleted", "skipped")])


def revived_keys(spark: SparkSession, root: str) -> DataFrame:
    """Users deleted and later revived by an upsert during the merge."""
    L = Landed(spark, root)
    r = replay_long(change_entries(L.feed_pages), (USER,), _stored_users(L))
    return r.where(F.col("change") == REVIVED).groupBy("customer_id", F.col("k0").alias("user_id")).agg(
        F.count(F.lit(1)).alias("revivals"))


def user_dim_delta(spark: SparkSession, root: str) -> DataFrame:
    """Users whose merged (name, is_deleted) differs from user_dim, or that are new."""
    L = Landed(spark, root)
    new = capture_users(spark, root)
    old = L.user_dim.select("customer_id", "user_id", F.col("name").alias("old_name"),
                            F.col("is_deleted").alias("old_deleted"))
    j = new.join(old, ["customer_id", "user_id"], "left")
    differs = ~F.col("old_name").eqNullSafe(F.col("name")) | ~F.col("old_deleted").eqNullSafe(F.col("is_deleted"))
    return j.where(differs).select("customer_id", "user_id", "old_name", F.col("name").alias("new_name"),
                                   "old_deleted", F.col("is_deleted").alias("new_deleted"))


def rule_type_moves(spark: SparkSession, root: str) -> DataFrame:
    """Access rules live in both the LLM and MCP rule tables after a type change."""
    rules = capture_access_rules(spark, root).where(~F.col("is_deleted"))
    llm = rules.where(F.col("table_name") == "llm_access_rule").select(
        "customer_id", "rule_id", F.col("name").alias("llm_name"))
    mcp = rules.where(F.col("table_name") == "mcp_access_rule").select(
        "customer_id", "rule_id", F.col("name").alias("mcp_name"))
    return llm.join(mcp, ["customer_id", "rule_id"])


def tenant_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """User keys written by more than one tenant of the same customer."""
    staged = stage_long(change_entries(Landed(spark, root).feed_pages), (USER,)).where(F.col("k0").isNotNull())
    d = staged.select("fetch_id", "position", "customer_id", "tenant_id", "k0").dropDuplicates(["fetch_id", "position"])
    g = d.groupBy("customer_id", F.col("k0").alias("user_id")).agg(
        F.count_distinct("tenant_id").alias("tenants"), F.count(F.lit(1)).alias("entries"))
    return g.where(F.col("tenants") >= 2)


def customer_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live and deleted rows per customer in every per-customer dimension."""
    dims = stream_dimensions(spark, root).select("customer_id", "table_name", "is_deleted")
    tenants = capture_tenants(spark, root).select("customer_id", F.lit("tenant").alias("table_name"), "is_deleted")
    u = dims.unionByName(tenants)
    return u.groupBy("customer_id", "table_name").agg(
        F.count_if(~F.col("is_deleted")).alias("live"), F.count_if(F.col("is_deleted")).alias("deleted"))


def reject_rate_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Malformed and poison change rates per customer and cycle."""
    L = Landed(spark, root)
    entries = change_entries(L.feed_pages)
    d = rep.distinct_entries(entries, ["customer_id", "cycle_no", "change_id", "entity_type", "action"])
    bad = ~audit_ops.is_well_formed()
    per = d.groupBy("customer_id", "cycle_no").agg(F.count(F.lit(1)).alias("entries"),
                                                   F.count_if(bad).alias("malformed"))
    w = page_winners(stage_long(entries, STREAM_SPECS), STREAM_SPECS[0], keep=MERGE_KEEP).where(
        F.col("reject_reason").isNotNull())
    poison = w.groupBy("customer_id", "cycle_no").agg(F.count(F.lit(1)).alias("poison"))
    j = per.join(poison, ["customer_id", "cycle_no"], "left")
    return j.select("customer_id", "cycle_no", "entries", "malformed",
                    F.coalesce("poison", F.lit(0).cast("bigint")).alias("poison"),
                    (F.col("malformed") / F.col("entries")).alias("malformed_rate"))


# ---------------------------------------------------------------- audit

def audit_append(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended to the audit log: well-formed entries not yet audited, once per pair and id."""
    L = Landed(spark, root)
    return audit_ops.audit_append(change_entries(L.feed_pages), L.change_audit)


def _all_audit(spark: SparkSession, root: str) -> DataFrame:
    L = Landed(spark, root)
    return L.change_audit.select(*audit_ops.AUDIT_COLUMNS).unionByName(audit_append(spark, root))


def audit_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows (stored and appended) with the tenant's name, deleted tenants included."""
    return audit_ops.audit_with_names(_all_audit(spark, root), capture_tenants(spark, root))


def audit_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Change-id ranges missing from each pair's audit trail."""
    return rep.audit_offset_gaps(_all_audit(spark, root))


# ---------------------------------------------------------------- progress

def _offsets(L: Landed) -> DataFrame:
    heads = prog.registry_heads(shred_registry_entries(L.registry_pages))
    return prog.page_offsets(L.feed_pages, heads)


def registry_heads(spark: SparkSession, root: str) -> DataFrame:
    """One head per cycle and pair, keeping first-seen order."""
    return prog.registry_heads(shred_registry_entries(Landed(spark, root).registry_pages))


def offset_commit(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's saved change offset after all landed cycles."""
    L = Landed(spark, root)
    return prog.offset_commit(L.change_cursor, _offsets(L))


def registry_offset_commit(spark: SparkSession, root: str) -> DataFrame:
    """The registry offset saved after the landed cycles."""
    L = Landed(spark, root)
    return prog.registry_offset_commit(registry_page_metadata(L.registry_pages),
                                       shred_registry_entries(L.registry_pages), _offsets(L))


def pending_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, which pairs to pull and from which offset."""
    L = Landed(spark, root)
    heads = prog.registry_heads(shred_registry_entries(L.registry_pages))
    return prog.pending_ranges(heads, L.change_cursor, prog.page_offsets(L.feed_pages, heads))


def stale_registry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Registry heads below the pair's offset at the start of their cycle: stale rows that are skipped.

    Such rows alone never move the registry offset unless a cycle lists at
    least 1,000 registry rows; ``cycle_commits`` tells whether the cycle
    committed anyway (some pair moved, or the 1,000-row rule).
    """
    L = Landed(spark, root)
    reg = shred_registry_entries(L.registry_pages)
    heads = prog.registry_heads(reg)
    offsets = prog.page_offsets(L.feed_pages, heads)
    stale = prog.pending_ranges(heads, L.change_cursor, offsets).where(~F.col("pull"))
    moved = offsets.where(F.col("progressed")).select("cycle_no").distinct().withColumn("moved", F.lit(True))
    rows = reg.groupBy("cycle_no").agg(F.count(F.lit(1)).alias("registry_rows"))
    j = stale.join(moved, "cycle_no", "left").join(rows, "cycle_no", "left")
    commits = F.coalesce(F.col("moved"), F.lit(False)) | (F.col("registry_rows") >= 1000)
    return j.select("cycle_no", "customer_id", "tenant_id", "head", "from_offset", commits.alias("cycle_commits"))


def known_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per landed cycle, the pairs with a saved change offset (driving tenant snapshot pulls)."""
    L = Landed(spark, root)
    return prog.known_pairs(L.change_cursor, _offsets(L), L.feed_pages.select("cycle_no"))


def pruned_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Offset ranges skipped when a pruned log made the pull jump to the registry head."""
    return prog.pruned_gaps(_offsets(Landed(spark, root)))


def bootstrap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs without a saved offset and where their first pull started."""
    L = Landed(spark, root)
    return prog.bootstrap_pairs(L.feed_pages, L.change_cursor)


def backlog_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """How far each pair's saved offset lags its latest registry head."""
    L = Landed(spark, root)
    return prog.backlog_per_pair(offset_commit(spark, root), shred_registry_entries(L.registry_pages))


def page_chain_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages that do not start where their pair's offset stood."""
    L = Landed(spark, root)
    return prog.page_chain_breaks(_offsets(L), L.change_cursor)


def cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per poll cycle: work done and whether the cycle was idle."""
    L = Landed(spark, root)
    return rep.cycle_summary(shred_registry_entries(L.registry_pages), L.registry_pages, _offsets(L),
                             shred_page_metadata(L.feed_pages), L.feed_pages)


# ---------------------------------------------------------------- catalogue

def _catalogue_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    spec = spec_by_table(CATALOGUE_SPECS, table)
    return cat.capture_catalogue(Landed(spark, root).catalogue_pulls, spec)


def capture_providers(spark: SparkSession, root: str) -> DataFrame:
    """The global provider dimension from catalogue snapshots and deltas."""
    return _catalogue_table(spark, root, "provider")


def capture_models(spark: SparkSession, root: str) -> DataFrame:
    """The global model dimension, with its provider id."""
    return _catalogue_table(spark, root, "model")


def capture_mcp_servers(spark: SparkSession, root: str) -> DataFrame:
    """The global MCP server dimension."""
    return _catalogue_table(spark, root, "mcp_server")


def capture_mcp_tools(spark: SparkSession, root: str) -> DataFrame:
    """The global MCP tool dimension, with its server id."""
    return _catalogue_table(spark, root, "mcp_tool")


def capture_tenants(spark: SparkSession, root: str) -> DataFrame:
    """The per-customer tenant dimension from per-pair tenant snapshots."""
    spec = spec_by_table(CATALOGUE_SPECS, "tenant")
    return cat.capture_catalogue(Landed(spark, root).tenant_pulls, spec)


def catalogue_pull_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per registry cycle: the catalogue requests the gate and the known pairs call for, against what landed.

    ``global_expected`` is the number of global types when the revision gate
    opens (else 0); ``tenant_expected`` the pairs with a saved offset by the
    end of the cycle. ``missing_tenants`` and ``unexpected_tenants`` count
    known pairs without a landed snapshot and snapshots of unknown pairs.
    """
    L = Landed(spark, root)
    n_global = len([s for s in CATALOGUE_SPECS if not s.per_tenant])
    gate = cat.revision_gate(L.registry_pages).select("cycle_no", "gate_open")
    landed_global = L.catalogue_pulls.groupBy("cycle_no").agg(F.count(F.lit(1)).alias("global_landed"))
    known = known_pairs(spark, root).select("cycle_no", "customer_id", "tenant_id", F.lit(True).alias("known"))
    pulled = L.tenant_pulls.select("cycle_no", "customer_id", "tenant_id").distinct().withColumn("pulled", F.lit(True))
    pairs = known.join(pulled, ["cycle_no", "customer_id", "tenant_id"], "full_outer").groupBy("cycle_no").agg(
        F.count_if(F.col("known")).alias("tenant_expected"),
        F.count_if(F.col("pulled")).alias("tenant_landed"),
        F.count_if(F.col("known") & F.col("pulled").isNull()).alias("missing_tenants"),
        F.count_if(F.col("pulled") & F.col("known").isNull()).alias("unexpected_tenants"))
    zero = F.lit(0).cast("bigint")
    j = gate.join(landed_global, "cycle_no", "left").join(pairs, "cycle_no", "left")
    return j.select(
        "cycle_no", "gate_open",
        F.when(F.col("gate_open"), F.lit(n_global)).otherwise(0).cast("bigint").alias("global_expected"),
        F.coalesce("global_landed", zero).alias("global_landed"),
        *[F.coalesce(c, zero).alias(c) for c in ("tenant_expected", "tenant_landed", "missing_tenants",
                                                 "unexpected_tenants")])


def catalogue_cursor_commit(spark: SparkSession, root: str) -> DataFrame:
    """Saved delta cursor per global catalogue type."""
    return cat.cursor_commit(Landed(spark, root).catalogue_pulls)


def catalogue_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whether each catalogue pull asked for the right snapshot or delta window."""
    return cat.catalogue_requests(Landed(spark, root).catalogue_pulls)


def revision_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, whether the global catalogue must be pulled."""
    return cat.revision_gate(Landed(spark, root).registry_pages)


def revision_commit(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue revision stored after the landed cycles."""
    return cat.revision_commit(Landed(spark, root).registry_pages)


def catalogue_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """What each global pull did to each entity it carried."""
    return cat.snapshot_diff(Landed(spark, root).catalogue_pulls)


def tenant_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tenant inserts, renames, deletions and revivals seen in per-pair snapshots."""
    return cat.tenant_snapshot_changes(Landed(spark, root).tenant_pulls)


def orphan_models(spark: SparkSession, root: str) -> DataFrame:
    """Live models whose provider is missing or deleted."""
    return cat.orphans(capture_models(spark, root), capture_providers(spark, root), "model_id", "provider_id")


def orphan_tools(spark: SparkSession, root: str) -> DataFrame:
    """Live MCP tools whose server is missing or deleted."""
    return cat.orphans(capture_mcp_tools(spark, root), capture_mcp_servers(spark, root), "mcp_tool_id",
                       "mcp_server_id")


def model_provider_view(spark: SparkSession, root: str) -> DataFrame:
    """Models with their provider's name, deleted rows included."""
    return cat.model_provider_view(capture_models(spark, root), capture_providers(spark, root))


# ---------------------------------------------------------------- reports

def _entries(spark: SparkSession, root: str) -> DataFrame:
    return change_entries(Landed(spark, root).feed_pages)


def changes_per_customer_day(spark: SparkSession, root: str) -> DataFrame:
    """Landed changes per customer, day, entity type and action."""
    return rep.changes_per_customer_day(_entries(spark, root))


def pair_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Entry volume per tenant pair, to expose hot tenants."""
    L = Landed(spark, root)
    return rep.pair_skew_report(change_entries(L.feed_pages), L.feed_pages)


def change_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of commit-to-landing lag per entity type."""
    return rep.change_lag_quantiles(_entries(spark, root))


def distinct_entities_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct entities touched per customer and cycle."""
    return rep.distinct_entities_approx(_entries(spark, root))


def daily_active_actors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct change authors per day."""
    return rep.daily_active_actors_approx(_entries(spark, root))


def top_actors(spark: SparkSession, root: str) -> DataFrame:
    """The five most active change authors per customer."""
    return rep.top_actors(_entries(spark, root))


def entity_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequently changed entities per customer."""
    return rep.entity_change_frequency(_entries(spark, root))


def actor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each author's changes grouped into work sessions."""
    return rep.actor_sessions(_entries(spark, root))


def out_of_order_entries(spark: SparkSession, root: str) -> DataFrame:
    """Changes committed earlier than a change with a lower id in the same pair."""
    return rep.out_of_order_entries(_entries(spark, root))


def duplicate_change_ids(spark: SparkSession, root: str) -> DataFrame:
    """Change ids delivered more than once for a pair, and whether the copies agree."""
    return rep.duplicate_change_ids(_entries(spark, root))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Top-level machine-payload fields per entity type, to spot schema drift."""
    return rep.payload_field_profile(_entries(spark, root))


def activation_types(spark: SparkSession, root: str) -> DataFrame:
    """Activations per modified entity type, and how many were forced."""
    return rep.activation_types(_entries(spark, root))

