"""Loads checked against a plain-Python loader that applies batches one at a time."""

import datetime as dt
import json
import os
import tempfile

import pytest

from creatorlens.plans import loading
from creatorlens.streaming.ingest import IngestLayout, run_ingest
from tests.helpers import assert_matches_sql, assert_rows_equal, duck


def landed_lines(base):
    return duck(base).execute(
        "SELECT batch_id, source_hashtag, landed_at, payload FROM landed_posts").fetchall()


def parse(payload):
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("id"), str) or obj["id"] == "":
        return None
    return obj


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def batches_in_order(lines):
    start = {}
    for b, _, landed, _ in lines:
        start[b] = min(start.get(b, landed), landed)
    return sorted(start, key=lambda b: (start[b], b))


def test_parse_post_payloads_matches_python(spark, odd):
    expected = []
    for b, _, landed, payload in landed_lines(odd):
        obj = parse(payload)
        if obj is None:
            continue
        ts = obj.get("timestamp")
        expected.append((
            b, utc(landed), obj["id"], obj.get("shortCode"), obj.get("type"), obj.get("productType"),
            obj.get("caption"), obj.get("likesCount"), obj.get("commentsCount"),
            dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).replace(tzinfo=None) if ts else None,
            obj.get("ownerUsername"), obj.get("ownerId"),
            json.dumps(obj.get("images") if obj.get("images") is not None else [], ensure_ascii=False),
            json.dumps(obj.get("childPosts") if obj.get("childPosts") is not None else [], ensure_ascii=False),
            json.dumps(obj.get("musicInfo") if obj.get("musicInfo") is not None else {}, ensure_ascii=False),
            payload))
    got = loading.parse_post_payloads(spark, odd).collect()
    assert_rows_equal([tuple(r) for r in got], expected)


def sequential_load(base):
    """Apply landed batches in order, as a row-by-row loader would, with its counts."""
    con = duck(base)
    posts = {r[0]: {"likes_count": r[1], "comments_count": r[2], "caption": r[3], "owner_username": r[4],
                    "posted_at": r[5], "raw_payload": r[6], "collected_at": utc(r[7]), "updated_at": utc(r[8])}
             for r in con.execute("SELECT id, likes_count, comments_count, caption, owner_username, posted_at, "
                                  "raw_payload, collected_at, updated_at FROM ig_posts").fetchall()}
    for p in posts.values():
        p["posted_at"] = utc(p["posted_at"]) if p["posted_at"] else None
    links = {(r[0], r[1]): utc(r[2]) for r in con.execute(
        "SELECT post_id, source_hashtag, collected_at FROM post_sources").fetchall()}
    lines = landed_lines(base)
    counts = {}
    for batch in batches_in_order(lines):
        rows = sorted([ln for ln in lines if ln[0] == batch], key=lambda ln: (ln[2], ln[3]))
        inserted, total, new_links = set(), 0, set()
        for _, tag, landed, payload in rows:
            obj = parse(payload)
            if obj is None:
                continue
            total += 1
            pid, landed = obj["id"], utc(landed)
            if pid not in posts:
                inserted.add(pid)
                posts[pid] = {"collected_at": landed}
            ts = obj.get("timestamp")
            prev = posts[pid]
            if "_last" not in prev or landed >= prev["_last"]:
                prev["_last"] = landed
                prev.update({"likes_count": obj.get("likesCount"), "comments_count": obj.get("commentsCount"),
                             "caption": obj.get("caption"), "owner_username": obj.get("ownerUsername"),
                             "posted_at": dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).replace(tzinfo=None)
                             if ts else None, "raw_payload": payload, "updated_at": landed})
            if (pid, tag) not in links:
                links[(pid, tag)] = landed
                new_links.add((pid, tag))
        counts[batch] = (len(inserted), total - len(inserted), len(new_links), total)
    table = [(k, v["likes_count"], v["comments_count"], v["caption"], v["owner_username"], v["posted_at"],
              v["raw_payload"], v["collected_at"], v["updated_at"]) for k, v in posts.items()]
    return table, [(b, *c) for b, c in counts.items()], [(k[0], k[1], v) for k, v in links.items()]


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_batch_load_counts_match_sequential_loader(spark, request, which):
    base = request.getfixturevalue(which)
    _, counts, links = sequential_load(base)
    assert_rows_equal([tuple(r) for r in loading.batch_load_counts(spark, base).collect()], counts)
    assert_rows_equal([tuple(r) for r in loading.insert_new_post_sources(spark, base).collect()], links)


def test_ingest_matches_sequential_loader_and_restarts_cleanly(spark, odd):
    table, _, _ = sequential_load(odd)
    root = tempfile.mkdtemp(prefix="ingest-")
    streamed = loading.ingest_post_batches(spark, odd, root=root).collect()
    assert_rows_equal([tuple(r) for r in streamed], table)
    # A restart with nothing new landed leaves the table as it was.
    again = run_ingest(spark, odd, IngestLayout(root)).select(*loading.INGEST_COLUMNS).collect()
    assert_rows_equal([tuple(r) for r in again], table)
    assert os.path.isdir(os.path.join(root, "quarantine"))


def test_replayed_and_late_lines_change_nothing(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from creatorlens.sources.tables import Tables
    from creatorlens.streaming.ingest import apply_micro_batch, seed_tables

    t, layout = Tables(spark, odd), IngestLayout(str(tmp_path))
    seed_tables(spark, layout, t.ig_posts, t.post_sources)

    def stored():
        counts = spark.read.parquet(f"{layout.load_counts}/micro_batch=0").drop("micro_batch")
        return [sorted(map(repr, df.collect())) for df in (layout.posts.read(spark), layout.links.read(spark), counts)]

    apply_micro_batch(spark, layout, t.landed_posts, 0)
    once = stored()
    apply_micro_batch(spark, layout, t.landed_posts, 0)
    assert stored() == once
    # The same posts with other captions, landed long before.
    late = t.landed_posts.withColumn("landed_at", F.lit("2001-01-01").cast("timestamp")).withColumn(
        "payload", F.regexp_replace("payload", '"caption": ?"', '"caption": "late '))
    apply_micro_batch(spark, layout, late, 1)
    assert stored()[:2] == once[:2]


def test_ingest_without_shared_folder_computes_same_table(spark, odd):
    from creatorlens.operators import ingest
    from creatorlens.sources.tables import Tables

    t = Tables(spark, odd)
    parsed, _ = ingest.valid_lines(t.landed_posts)
    once = ingest.apply_landed(t.ig_posts, parsed)
    twice = ingest.apply_landed(once, parsed)
    table, _, _ = sequential_load(odd)
    assert_rows_equal([tuple(r) for r in once.select(*loading.INGEST_COLUMNS).collect()], table)
    assert_rows_equal([tuple(r) for r in twice.select(*loading.INGEST_COLUMNS).collect()], table)


@pytest.mark.parametrize("query,sql", [(loading.insert_new_post_sources, loading.INSERT_NEW_POST_SOURCES_SQL),
                                       (loading.batch_load_counts, loading.BATCH_LOAD_COUNTS_SQL),
                                       (loading.quarantined_payloads, loading.QUARANTINED_PAYLOADS_SQL)],
                         ids=["insert_new_post_sources", "batch_load_counts", "quarantined_payloads"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_link_and_count_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)


def test_only_strict_objects_with_a_text_id_are_valid(spark):
    from creatorlens.sources.payloads import parse_posts

    # Made-up lines, most of them deliberately malformed; the first holds a very long nested text.
    long = '{"id": "1", "childPosts": [{"caption": "' + "a\\n" * 200_000 + '"}]}'
    lines = [long, '{"id": 123}', "{'id': '1'}", '{"id": "1"} trailing', '{"id": "1"}, {"id": "2"}', '{"id": ""}', "", None, "[1]"]
    posts, quarantine = parse_posts(spark.createDataFrame([(x,) for x in lines], "payload string"))
    assert [r.id for r in posts.select("id", "child_posts").collect()] == ["1"]
    assert sorted(r.reason for r in quarantine.collect()) == ["missing_id"] * 2 + ["unparsable"] * 6
