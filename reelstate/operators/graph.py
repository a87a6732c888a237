"""Credit graph: Person, Movie and TV_Series nodes with ACTED_IN and WORKS_ON edges.

Node identity is ``(label, node_id)``: movie, series and person ids overlap, so the
label is always part of the key.  Edges go from a person to a title and are
maintained incrementally: a run rewrites only the (edge type, title, person) groups
named in its credit diffs.  A person who left a title keeps a tombstone
(``is_deleted``) instead of disappearing, so consumers can apply deletions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstate.functions.json import exact_json_sql
from reelstate.specs import CREDITS_DDL, PRESETS, TITLE_SPECS, EntitySpec

# Edge type per credit list and the entry field that names the role on the edge.
EDGE_TYPES = {"cast": "ACTED_IN", "crew": "WORKS_ON"}
ROLE_FIELD = {"cast": "character", "crew": "job"}
# Entry fields carried on each edge type, beside the person id.
EDGE_PROPERTIES = {
    "cast": ("cast_id", "character", "credit_id", "known_for_department"),
    "crew": ("department", "job", "known_for_department"),
}
ALL_PROPERTIES = ("cast_id", "character", "credit_id", "department", "job", "known_for_department")
EDGE_GROUP = ("edge_type", "title_label", "title_id", "person_id")
EDGE_COLUMNS = (*EDGE_GROUP, *ALL_PROPERTIES, "role", "is_deleted", "batch_version")
NODE_COLUMNS = ("label", "node_id", "name", "popularity", "batch_version")


def _label_of(specs: Sequence[EntitySpec]) -> Column:
    expr = None
    for s in specs:
        cond = F.col("data_type") == s.data_type
        expr = F.when(cond, F.lit(s.node_label)) if expr is None else expr.when(cond, F.lit(s.node_label))
    return expr


def graph_nodes(
    rows: DataFrame,
    specs: Sequence[EntitySpec] = tuple(PRESETS.values()),
    key: str = "id_of_data_type",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project refined rows to labelled nodes with display name and popularity.

    ``key`` is ``id_of_data_type`` (the envelope's entity id) or ``payload_id`` (the
    payload's own top-level id field).  Types without a spec give no node.  Nodes also get
    the columns of ``rows`` that ``keep`` names.
    """
    types = [s.data_type for s in specs]
    fields = []
    for s in specs:
        detail = [f"popularity:double"]
        if s.name_field:
            detail.append(f"{s.name_field}:string")
        fields.append(f"{s.id_field} bigint, {s.detail_field} struct<{','.join(detail)}>")
    schema = ", ".join(fields)
    parsed = rows.where(F.col("data_type").isin(*types)).withColumn("_p", F.expr(exact_json_sql("raw_df", schema)))
    name = popularity = payload_id = None
    for s in specs:
        cond = F.col("data_type") == s.data_type
        d = F.col("_p")[s.detail_field]
        n = d[s.name_field] if s.name_field else F.lit(None).cast("string")
        name = F.when(cond, n) if name is None else name.when(cond, n)
        popularity = F.when(cond, d["popularity"]) if popularity is None else popularity.when(cond, d["popularity"])
        pid = F.col("_p")[s.id_field]
        payload_id = F.when(cond, pid) if payload_id is None else payload_id.when(cond, pid)
    node_id = F.col("id_of_data_type") if key == "id_of_data_type" else payload_id
    return parsed.select(
        _label_of(specs).alias("label"),
        node_id.alias("node_id"),
        name.alias("name"),
        popularity.alias("popularity"),
        F.col("batch_version"),
        *keep,
    )


def upsert_nodes(stored: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("label", "node_id")) -> DataFrame:
    """Replace or insert nodes by key; one row per key even if the write repeats a key.

    Which of several incoming rows with one key survives is not specified.
    """
    keys = list(keys)
    one_each = incoming.dropDuplicates(keys)
    kept = stored.join(one_each.select(*keys), keys, "left_anti")
    return kept.unionByName(one_each.select(*stored.columns))


def require_keys(nodes: DataFrame, keys: Sequence[str] = ("label", "node_id")) -> DataFrame:
    """Fail the whole write, when it runs, if any node has a NULL key.

    The check is a filter, so it is evaluated for every row and cannot be pruned.
    """
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    check = F.when(missing, F.raise_error(F.lit("node key is NULL; the write is refused"))).otherwise(F.lit(True))
    return nodes.where(check)


def upsert_nodes_strict(stored: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("label", "node_id")) -> DataFrame:
    """Upsert under a uniqueness and presence constraint: any NULL key fails the write."""
    return upsert_nodes(stored, require_keys(incoming, keys), keys)


def upsert_nodes_lenient(stored: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("label", "node_id")) -> DataFrame:
    """Upsert under a uniqueness constraint only: nodes with a NULL key are skipped."""
    return upsert_nodes(stored, incoming.dropna(subset=list(keys)), keys)


def credit_edges(winners: DataFrame, *list_names: str, specs: Sequence[EntitySpec] = TITLE_SPECS) -> DataFrame:
    """Edge rows to write for credit lists (``cast``, ``crew``) of accepted titles, from one parse of their text.

    For each title and each distinct person in its added or removed ids: one live
    row per distinct entry the title still holds for that person, or a single
    tombstone (properties NULL, ``is_deleted``) when it holds none.  Entries and touched
    people meet in groups of one title and person, so a title with very many credits
    is spread over tasks.
    """
    titles = winners.where(F.col("data_type").isin(*[s.data_type for s in specs]))
    parsed = titles.withColumn("_c", F.expr(exact_json_sql("raw_df", CREDITS_DDL)))
    types = {p: "bigint" if p == "cast_id" else "string" for p in ALL_PROPERTIES}
    no_props = F.lit(None).cast("struct<" + ",".join(f"{p}:{kind}" for p, kind in types.items()) + ">")

    def credits(list_name: str) -> Column:
        """The people that the diffs of one list name, and the entries that it holds."""
        own, edge_type = EDGE_PROPERTIES[list_name], F.lit(EDGE_TYPES[list_name]).alias("edge_type")
        touched = F.array_distinct(F.filter(F.concat(f"{list_name}s_added", f"{list_name}s_removed"), lambda p: p.isNotNull()))

        def entry(e: Column) -> Column:
            props = F.struct(*[(e[p] if p in own else F.lit(None).cast(kind)).alias(p) for p, kind in types.items()])
            return F.struct(edge_type, e["person_id"].alias("person_id"), props.alias("props"), F.lit(False).alias("touched"))

        people = F.transform(touched, lambda p: F.struct(edge_type, p.alias("person_id"), no_props.alias("props"), F.lit(True).alias("touched")))
        # Without diffs a list has nothing to write; it must not hide the other list.
        return F.coalesce(F.concat(people, F.transform(F.coalesce(F.col("_c")[f"{list_name}s_info"], F.array()), entry)), F.array())

    title = (_label_of(specs).alias("title_label"), F.col("id_of_data_type").alias("title_id"), "batch_version")
    held = (
        parsed.select(*title, F.inline(F.concat(*map(credits, list_names))))
        .groupBy(*EDGE_GROUP, "batch_version")
        .agg(F.max("touched").alias("touched"), F.collect_set("props").alias("held"))
        .where("touched")
    )
    role = F.coalesce(*[F.when(F.col("edge_type") == EDGE_TYPES[name], F.col(f"props.{ROLE_FIELD[name]}")) for name in list_names])
    return held.select("*", F.explode_outer("held").alias("props")).select(
        *EDGE_GROUP,
        *[F.col(f"props.{p}").alias(p) for p in ALL_PROPERTIES],
        role.alias("role"),
        F.col("props").isNull().alias("is_deleted"),
        "batch_version",
    )


def edge_rows(winners: DataFrame) -> DataFrame:
    """ACTED_IN and WORKS_ON rows to write for a batch of accepted titles."""
    return credit_edges(winners, "cast", "crew")


def upsert_edges(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace every (edge type, title, person) group present in ``new_rows``; keep the rest."""
    keys = list(EDGE_GROUP)
    groups = new_rows.select(*keys).distinct()
    kept = stored.join(groups, keys, "left_anti")
    return kept.select(*EDGE_COLUMNS).unionByName(new_rows.select(*EDGE_COLUMNS))


def stub_people(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Person ids at the end of a live edge that have no Person node."""
    people = nodes.where(F.col("label") == "Person").select(F.col("node_id").alias("person_id"))
    live = edges.where(~F.col("is_deleted")).select("person_id").distinct()
    return live.join(people, "person_id", "left_anti")


def traverse(
    links: DataFrame,
    seed_label: str,
    seed_id: int,
    max_hops: int,
) -> DataFrame:
    """Nodes reachable from a seed over undirected person-title links, with shortest hop count.

    ``links`` has ``person_id, title_label, title_id``.  Each hop is one join of the
    frontier with the links and an anti join against what was already visited, so
    no node is expanded twice.  Each frontier is cached as it is produced, so the
    next hop reads it instead of recomputing the earlier hops.
    """
    spark = links.sparkSession
    links = links.select("person_id", "title_label", "title_id").distinct()
    visited = spark.createDataFrame([(seed_label, seed_id, 0)], "label string, node_id bigint, hop int")
    frontier = visited
    for hop in range(1, max_hops + 1):
        people_side = hop % 2 == 1 if seed_label == "Person" else hop % 2 == 0
        if people_side:
            nxt = frontier.where(F.col("label") == "Person").join(
                links, F.col("node_id") == F.col("person_id")
            ).select(F.col("title_label").alias("label"), F.col("title_id").alias("node_id"))
        else:
            nxt = frontier.where(F.col("label") != "Person").join(
                links, (F.col("label") == F.col("title_label")) & (F.col("node_id") == F.col("title_id"))
            ).select(F.lit("Person").alias("label"), F.col("person_id").alias("node_id"))
        nxt = nxt.distinct().join(visited.select("label", "node_id"), ["label", "node_id"], "left_anti")
        frontier = nxt.withColumn("hop", F.lit(hop)).persist()
        visited = visited.unionByName(frontier)
    return visited


def collaborator_pairs(credits: DataFrame, min_shared: int = 2, heavy_size: int = 1000) -> DataFrame:
    """Pairs of people credited together on at least ``min_shared`` distinct titles.

    ``credits`` has ``person_id, title_label, title_id``.  Only people on two or
    more titles can qualify, so everyone else is dropped first.  Pairs are then
    enumerated inside *light* titles (at most ``heavy_size`` such people), which
    bounds the work per title.  Inside heavy titles no pairs are enumerated:
    a pair sharing a heavy title qualifies only if it also shares another title,
    so it is found either through a light title or through a second heavy title.
    Pairs of heavy titles are formed per person, and pairs of people are formed
    only within such a two-title group, where every pair produced is an answer.
    Shared heavy titles of every candidate pair are then counted by joins.
    """
    title = ["title_label", "title_id"]
    pt = credits.select("person_id", *title).distinct().withColumn("is_movie", F.col("title_label") == "Movie")
    busy = pt.groupBy("person_id").agg(F.count(F.lit(1)).alias("deg")).where(F.col("deg") >= min_shared)
    pt = pt.join(busy.select("person_id"), "person_id", "left_semi")
    sizes = pt.groupBy(*title).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    pt = pt.join(sizes, title)
    light = pt.where(F.col("size") <= heavy_size)
    heavy = pt.where(F.col("size") > heavy_size).select("person_id", *title, "is_movie")

    a = light.select(*title, "is_movie", F.col("person_id").alias("person_a"))
    b = light.select(*title, F.col("person_id").alias("person_b"))
    light_counts = (
        a.join(b, title)
        .where(F.col("person_a") < F.col("person_b"))
        .groupBy("person_a", "person_b")
        .agg(
            F.count(F.lit(1)).alias("light_titles"),
            F.count(F.when(F.col("is_movie"), 1)).alias("light_movies"),
        )
    )

    h1 = heavy.select("person_id", F.col("title_label").alias("l1"), F.col("title_id").alias("t1"))
    h2 = heavy.select("person_id", F.col("title_label").alias("l2"), F.col("title_id").alias("t2"))
    title_pairs = h1.join(h2, "person_id").where(
        (F.col("l1") < F.col("l2")) | ((F.col("l1") == F.col("l2")) & (F.col("t1") < F.col("t2")))
    )
    pa = title_pairs.select("l1", "t1", "l2", "t2", F.col("person_id").alias("person_a"))
    pb = title_pairs.select("l1", "t1", "l2", "t2", F.col("person_id").alias("person_b"))
    heavy_pairs = pa.join(pb, ["l1", "t1", "l2", "t2"]).where(F.col("person_a") < F.col("person_b"))

    candidates = light_counts.select("person_a", "person_b").unionByName(
        heavy_pairs.select("person_a", "person_b")
    ).distinct()
    ha = heavy.select(F.col("person_id").alias("person_a"), *title, "is_movie")
    hb = heavy.select(F.col("person_id").alias("person_b"), *title)
    heavy_counts = (
        candidates.join(ha, "person_a")
        .join(hb, ["person_b", *title])
        .groupBy("person_a", "person_b")
        .agg(
            F.count(F.lit(1)).alias("heavy_titles"),
            F.count(F.when(F.col("is_movie"), 1)).alias("heavy_movies"),
        )
    )
    total = candidates.join(light_counts, ["person_a", "person_b"], "left").join(
        heavy_counts, ["person_a", "person_b"], "left"
    )
    shared = F.coalesce("light_titles", F.lit(0)) + F.coalesce("heavy_titles", F.lit(0))
    movies = F.coalesce("light_movies", F.lit(0)) + F.coalesce("heavy_movies", F.lit(0))
    return total.select(
        "person_a",
        "person_b",
        shared.cast("bigint").alias("shared_titles"),
        movies.cast("bigint").alias("shared_movies"),
    ).where(F.col("shared_titles") >= min_shared)


def importance(links: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank of people and titles over undirected ``links`` (person_id, title_label, title_id).

    Returns label, node_id, links (how many the node has) and score; scores add up to one.  Every node
    has a link, so no score is lost at dead ends.  A round sums what arrives at a node before the
    shuffle, and its scores are checkpointed, so a lost executor costs one round at most.
    """
    pairs = links.select("person_id", "title_label", "title_id").distinct()
    person, title = (F.lit("Person"), F.col("person_id")), (F.col("title_label"), F.col("title_id"))

    def directed(source: tuple[Column, Column], target: tuple[Column, Column]) -> DataFrame:
        return pairs.select(source[0].alias("label"), source[1].alias("node_id"), target[0].alias("to_label"), target[1].alias("to_id"))

    edges = directed(person, title).unionByName(directed(title, person)).checkpoint()
    degrees = edges.groupBy("label", "node_id").agg(F.count(F.lit(1)).alias("links")).checkpoint()
    nodes = degrees.count()
    scores = degrees.withColumn("score", F.lit(1 / max(nodes, 1)))
    for _ in range(rounds):
        shares = scores.select("label", "node_id", (F.col("score") / F.col("links")).alias("share"))
        arriving = edges.join(shares, ["label", "node_id"]).groupBy(F.col("to_label").alias("label"), F.col("to_id").alias("node_id")).agg(F.sum("share").alias("arriving"))
        score = F.lit((1 - damping) / max(nodes, 1)) + damping * F.col("arriving")
        scores = degrees.join(arriving, ["label", "node_id"]).select("label", "node_id", "links", score.alias("score")).checkpoint()
    return scores
