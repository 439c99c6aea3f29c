"""The profile table: small changes rewrite little, and streams see them from the next batch on."""

from pathlib import Path
from ruleweave.plans.enrichment_jobs import context
from ruleweave.sources import profiles
from table_folders import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upserts_rewrite_changed_buckets_only(spark, tmp_path):
    folder = str(tmp_path)
    t, _ = context(spark, data_dir("odd"))
    updates = t.profile_updates
    profiles.write_profiles(t.profile_store, folder, buckets=7)
    early, late = updates.where("update_id % 3 = 0"), updates.where("update_id % 3 > 0")
    profiles.upsert_profiles(late, folder)
    found = profiles.upsert_profiles(early, folder)     # changes that arrive late win only where they are the latest
    assert rows(found) == rows(profiles.latest_profile_values(t.profile_store, updates))
    before = set(tmp_path.rglob("*.parquet"))
    one = spark.sql("select 9L as update_id, 'User1' as key, '{}' as value, timestamp'2030-01-01' as updated_at")
    changed = profiles.upsert_profiles(one, folder)
    assert len(set(tmp_path.rglob("*.parquet")) - before) == 1
    assert rows(changed.where("key <> 'User1'")) == rows(found.where("key <> 'User1'"))
    assert changed.where("key = 'User1'").first().value == "{}"
    assert rows(profiles.upsert_profiles(one.limit(0), folder)) == rows(changed)
    Path(max(tmp_path.glob("buckets=*/version=*")), "_SUCCESS").unlink()      # as if the last write had been stopped
    assert rows(profiles.current_profiles(spark, folder)) == rows(found)
    assert rows(profiles.upsert_profiles(one, folder)) == rows(changed)
