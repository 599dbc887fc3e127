"""Test streaming jobs with restarts, replayed micro-batches and late-arriving plays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import pytest

from playtally import layout
from playtally.cli import main
from playtally.operators import joins
from playtally.schemas import RAW_PLAY_FIELDS, SONG_FIELDS, USER_FIELDS
from playtally.sources.inbox import Inbox
from playtally.streaming.base import StreamJob
from playtally.streaming.ingest import DedupJob, IngestJob
from playtally.streaming.kpis import ChartJob, GenreKpiJob
from playtally.streaming.monitor import QualityJob
from playtally.streaming.windows import SessionJob, SlidingCountJob
from tests.compare import to_sorted_tuples
from tests.samples import (
    SAMPLE_DELIVERY,
    PLAY_HEADER,
    read_file_tree,
    create_dataframe,
    july_date,
    june_date,
    make_song_row,
    write_files,
)


@pytest.fixture
def places(spark, tmp_path) -> tuple[Inbox, str]:
    return Inbox(spark, str(tmp_path)), f"{tmp_path}/job"


@pytest.fixture
def users(spark):
    return create_dataframe(spark, [], **USER_FIELDS)


@pytest.fixture
def songs(spark):
    return create_dataframe(
        spark,
        [make_song_row(track, "rock", "10000") for track in "abcd"],
        **SONG_FIELDS,
    )


def make_play_row(
    user_id, track_id, time_of_day: str, delivery_date=june_date(26), source_no: int = 1
) -> tuple:
    return user_id, track_id, f"2024-06-25 {time_of_day}", source_no, delivery_date


def feed(job: StreamJob, *plays: tuple) -> None:
    job.inbox.deliver(create_dataframe(job.spark, plays, **RAW_PLAY_FIELDS))
    job.run()


def run_with_crash_and_restart(job: StreamJob, *plays: tuple) -> None:
    """Simulate a crash between a batch's write and its checkpoint commit, then restart the job."""
    job.inbox.deliver(create_dataframe(job.spark, plays, **RAW_PLAY_FIELDS))
    job.inbox.take_in()
    job.start(availableNow=True).awaitTermination()
    commits_dir = Path(job.checkpoint, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for commit_file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        commit_file.unlink(missing_ok=True)
    job.run()


def test_files_are_ingested_once_and_then_archived(places, users, songs, tmp_path):
    job = IngestJob(*places, users, songs)
    feed(job, make_play_row(1, "a", "08:00"), make_play_row(None, "a", "08:00"))
    run_with_crash_and_restart(
        job, make_play_row(1, "a", "08:00"), make_play_row(2, "x", "09:00")
    )
    assert to_sorted_tuples(job.read(), "user_id", "track_genre") == [
        (1, "rock"),
        (1, "rock"),
        (2, None),
    ]
    assert (
        not list((tmp_path / "raw_data").rglob("*.parquet"))
        and not job.inbox.taken_in()
    )
    assert job.spark.read.parquet(f"{tmp_path}/archived_data/*").count() == 4


def test_corrupt_file_is_not_archived(places, users, songs, tmp_path):
    # Simulate corruption with a play file that is not valid Parquet.
    write_files(tmp_path, {"raw_data/torn.parquet": ["torn"]})
    with pytest.raises(Exception, match="torn.parquet"):
        IngestJob(*places, users, songs).run()
    assert list(read_file_tree(tmp_path / "intake").values()) == [b"torn\n"]
    assert not read_file_tree(tmp_path / "archived_data")


def test_csv_files_are_ingested_when_filename_is_reused(spark, users, songs, tmp_path):
    header = ",".join(RAW_PLAY_FIELDS)
    job_dir = f"{tmp_path}/job"
    exports = {
        path: SAMPLE_DELIVERY[path] for path in (layout.USERS_FILE, layout.SONGS_FILE)
    }
    plays = [
        header,
        "1,a,2024-06-25,1,2024-06-26",
        " 2 ,b,2024-06-25,1,2024-06-26",
        "x,a,,1,",
    ]
    root = write_files(tmp_path, exports | {"raw_data/monday.csv": plays})
    assert main(["stream", "ingest", root, job_dir, "--format", "csv"], spark) == 0
    job = IngestJob(Inbox(spark, root, "csv"), job_dir, users, songs)
    assert to_sorted_tuples(job.read(), "user_name", "track_genre") == [
        ("Ash, Jr.", "rock"),
        ("Bo", "jazz"),
    ]

    write_files(tmp_path, {"raw_data/monday.csv": plays[:2]})
    job.run()
    assert to_sorted_tuples(job.read(), "user_id") == [(1,), (1,), (2,)]
    assert len(read_file_tree(tmp_path / "archived_data")) == 2


def test_running_stream_ingests_successive_files_with_same_name(spark, tmp_path):
    job = DedupJob(Inbox(spark, str(tmp_path), "csv"), f"{tmp_path}/job")
    commits_dir = Path(job.checkpoint, "commits")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job.follow, 0.2)
        try:
            for batch_id in range(2):
                write_files(
                    tmp_path,
                    {"raw_data/_draft": [PLAY_HEADER, f"{batch_id},a,2024-06-25"]},
                )
                (tmp_path / "raw_data/_draft").rename(
                    tmp_path / "raw_data/streams1.csv"
                )
                while not (commits_dir / str(batch_id)).exists():
                    assert time.monotonic() < deadline and not job_future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    job_future.result()
    assert to_sorted_tuples(job.read(), "user_id") == [(0,), (1,)]


def test_missing_columns_and_nulls_log_warnings(spark, users, songs, tmp_path, caplog):
    files = {
        layout.get_play_file_path(1): [
            PLAY_HEADER,
            "1,a,2024-06-25",
            ",a,soon",
            ",a,2024-06-25",
        ],
        layout.get_play_file_path(2): ["track_id", "a"],
        layout.get_play_file_path(3): [],
    }
    inbox = Inbox(spark, write_files(tmp_path, files), "csv")
    job = IngestJob(inbox, f"{tmp_path}/job", users, songs)
    job.inbox.take_in(june_date(26))
    job.run()
    assert "streams2/streams2.csv: no listen_time,user_id" in caplog.text
    assert "2024-06-26 streams1: 2 nulls in user_id" in caplog.messages
    assert to_sorted_tuples(job.account()) == [
        (june_date(26), 1, "ingested", "", 3, 2, 0, 1, 1),
        (june_date(26), 2, "skipped", "listen_time,user_id", 1, None, None, None, 0),
        (
            june_date(26),
            3,
            "skipped",
            "listen_time,track_id,user_id",
            0,
            None,
            None,
            None,
            0,
        ),
    ]
    assert len(read_file_tree(tmp_path / "archived_data")) == 3


def test_plays_from_delayed_delivery_are_counted_or_logged_as_dropped(
    places, songs, caplog
):
    (inbox, job_dir), newer_play = places, (2, "a", "2024-07-20", 1, july_date(21))
    session_job = SessionJob(inbox, job_dir)
    window_job = SlidingCountJob(inbox, f"{job_dir}2", songs)
    for row in (newer_play, newer_play, make_play_row(1, "a", "08:00")):
        feed(session_job, row)
    assert "batch 2: 1 rows were dropped behind the watermark" in caplog.text
    window_job.run()
    assert window_job.read().where("window_start < '2024-07-01'").count() == 4


def test_hot_key_appearing_in_later_batch_is_salted(
    awkward_spark, tmp_path, monkeypatch
):
    def salted_join_spy(facts, dimension, key, how, hot_keys):
        salted_keys.append(set(hot_keys))
        return salted_join(facts, dimension, key, how, hot_keys)

    salted_keys, salted_join = [], joins.salted_join
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    songs = create_dataframe(
        awkward_spark, [make_song_row("hit", "pop", "1")], **SONG_FIELDS
    )
    job = QualityJob(Inbox(awkward_spark, str(tmp_path)), f"{tmp_path}/job", songs)
    feed(job, make_play_row(1, "a", "08:00"))
    feed(job, *[make_play_row(1, "hit", "09:00")] * 30_000)
    assert salted_keys == [set(), {"hit"}]
    assert to_sorted_tuples(job.read(), "row_count", "unknown_tracks") == [(30_001, 1)]


def test_csv_columns_are_mapped_by_each_file_header(awkward_spark, tmp_path):
    files = {
        "raw_data/streams1/streams1-2024-06-26.csv": [
            '\ufeff"track_id",listen_time,device,user_id',
            '" a,""b""",2024-06-25 08:00,car,1',
        ],
        "raw_data/2024-06-27/streams2 [é].csv": ["user_id,track_id", "2,b,surplus"],
        "raw_data/streams3/streams3.csv": [
            "user_id,track_id,listen_time",
            "3, c ,2024-06-25",
        ],
    }
    inbox = Inbox(awkward_spark, write_files(tmp_path, files), "csv")
    modified_at = datetime(2024, 6, 28, 0, 30, tzinfo=timezone.utc).timestamp()
    os.utime(tmp_path / "raw_data/streams3/streams3.csv", (modified_at, modified_at))
    inbox.take_in()
    assert to_sorted_tuples(inbox.waiting()) == [
        (1, ' a,"b"', "2024-06-25 08:00", 1, june_date(26)),
        (2, "b", None, 2, june_date(27)),
        (3, " c ", "2024-06-25", 3, june_date(28)),
    ]
    job = SessionJob(inbox, f"{tmp_path}/job")
    job.run()
    assert to_sorted_tuples(job.read(), "user_id", "listen_count") == [(1, 1), (3, 1)]


def test_duplicates_arriving_weeks_later_are_dropped(places):
    job = DedupJob(*places)
    feed(
        job,
        make_play_row(1, "a", "08:00:00"),
        make_play_row(1, "a", "08:00:00", source_no=2),
    )
    duplicate = make_play_row(1, "a", "10:00:00+02:00", july_date(30), source_no=3)
    run_with_crash_and_restart(
        job, duplicate, make_play_row(1, "A", "08:00", july_date(30))
    )
    deduplicated = to_sorted_tuples(
        job.read(), "track_id", "source_no", "delivery_date"
    )
    assert deduplicated == [("A", 1, july_date(30)), ("a", 1, june_date(26))]


def test_late_plays_update_kpis_without_double_counting_listeners(
    places, users, songs, caplog
):
    job = GenreKpiJob(*places, users, songs)
    feed(job, make_play_row(1, "a", "08:00"), make_play_row(1, "unlisted", "08:10"))
    assert to_sorted_tuples(job.read()) == [
        ("rock#2024-06-25", june_date(25), "rock", 1, 1, 10, 10)
    ]
    assert "kept out 1 rows without a key" in caplog.text
    run_with_crash_and_restart(
        job,
        make_play_row(1, "b", "09:00", july_date(30)),
        make_play_row(2, "b", "09:00", july_date(30)),
    )
    assert to_sorted_tuples(job.read()) == [
        ("rock#2024-06-25", june_date(25), "rock", 3, 2, 30, 15)
    ]


def test_outranked_song_is_removed_from_chart(places, users, songs):
    job = ChartJob(*places, users, songs)
    feed(job, *(make_play_row(1, track, "08:00") for track in "abcd"))
    assert ("rock#2024-06-25#c",) in to_sorted_tuples(job.read(), "item_key")
    run_with_crash_and_restart(job, make_play_row(2, "d", "09:00", july_date(30)))
    assert to_sorted_tuples(job.read(), "item_key", "listen_count", "rank") == [
        ("2024-06-25#1", 5, 1),
        ("rock#2024-06-25#a", 1, 2),
        ("rock#2024-06-25#b", 1, 3),
        ("rock#2024-06-25#d", 2, 1),
    ]


def test_late_play_merges_open_sessions_and_expired_sessions_are_closed(places):
    job = SessionJob(*places)
    latest_accepted_play = (2, "a", "2024-07-02 23:59:59", 1, july_date(2))
    feed(
        job,
        make_play_row(1, "a", "00:00"),
        make_play_row(1, "a", "01:00"),
        latest_accepted_play,
    )
    assert job.open_sessions().count() == 3
    too_late_play = make_play_row(1, "a", "01:10", july_date(3))
    run_with_crash_and_restart(
        job, make_play_row(1, "a", "00:30", july_date(2)), too_late_play
    )
    for day in (20, 21):
        feed(job, (3, "a", f"2024-07-{day}", 1, july_date(day)))
    merged_session = (1, datetime(2024, 6, 25), datetime(2024, 6, 25, 1), 3)
    assert to_sorted_tuples(job.read().where("user_id = 1")) == [merged_session]
    assert to_sorted_tuples(job.open_sessions(), "user_id") == [(3,), (3,)]


def test_play_counts_in_four_sliding_windows_regardless_of_batching(places, songs):
    job = SlidingCountJob(*places, songs)
    feed(job, make_play_row(1, "a", "08:00"))
    run_with_crash_and_restart(
        job,
        make_play_row(1, "a", "08:29:59", july_date(2)),
        make_play_row(1, "a", "08:00", july_date(3)),
    )
    windows = to_sorted_tuples(job.read(), "window_start", "listen_count")
    counts = {f"{start:%H:%M}": count for start, count in windows}
    assert counts == {"07:15": 1, "07:30": 2, "07:45": 2, "08:00": 2, "08:15": 1}


def test_delivery_metrics_accumulate_across_batches(places, songs):
    job = QualityJob(*places, songs)
    feed(job, make_play_row(1, "unlisted", "08:00"))
    assert to_sorted_tuples(job.read()) == [(june_date(26), 1, 1, 0, 0, 0, 1, False)]
    run_with_crash_and_restart(job, make_play_row(None, None, "noon"))
    assert to_sorted_tuples(job.read()) == [(june_date(26), 1, 2, 1, 1, 1, 1, True)]
