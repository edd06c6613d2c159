"""Invariants of the builders and reports on random small inputs, checked by brute force.

The generated catalogs and logs are made up for these tests; they mix in
case variants, blanks, NULLs, placeholders and zero-padded ids.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tunelake.contracts import LISTEN_EVENTS_SCHEMA, SONG_RECORDS_SCHEMA
from tunelake.operators import star

ARTISTS = ["Ann", "ann", "Bo", " Bo", "", None]
TITLES = ["One", "Two", "", None]
USERS = ["7", "07", "8", "x", "", None]
SESSIONS = ["1", "2", "NONE", "", None]
BASE_MS = 1_541_400_000_000

song_rows = st.lists(
    st.tuples(
        st.sampled_from(["S1", "S2", "S3", "", None]),
        st.sampled_from(TITLES),
        st.sampled_from(["AR1", "AR2", ""]),
        st.sampled_from(ARTISTS),
        st.sampled_from([0, 2001, None]),
    ),
    max_size=8,
)
play_rows = st.lists(
    st.tuples(
        st.sampled_from(ARTISTS),
        st.sampled_from(TITLES),
        st.sampled_from(USERS),
        st.sampled_from(SESSIONS),
        st.sampled_from(["free", "paid", ""]),
        st.sampled_from(["NextSong", "NextSong", "Home", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=5).map(lambda i: BASE_MS + i * 97_000_000)),
    ),
    max_size=14,
)


def build(spark, songs, plays):
    catalog = spark.createDataFrame(
        [(1, a_id, None, None, "", a, s, t, 100.0, y, f"song_data/A/B/C/TR{i}.json") for i, (s, t, a_id, a, y) in enumerate(songs)],
        SONG_RECORDS_SCHEMA,
    )
    log = spark.createDataFrame(
        [
            (a, "Logged In", "Jo", "F", 0, "Doe", None, lvl, "Town", "PUT", page, None, sess, t, 200, ts, "agent", u,
             "log_data/2018/11/2018-11-05-events-000.json")
            for a, t, u, sess, lvl, page, ts in plays
        ],
        LISTEN_EVENTS_SCHEMA,
    )
    return log, catalog


def eligible(plays):
    return [p for p in plays if p[5] == "NextSong" and p[6] is not None and p[3] not in ("", None)]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(songs=song_rows, plays=play_rows)
def test_builders_match_brute_force(spark, songs, plays):
    log, catalog = build(spark, songs, plays)
    records_per_artist = Counter(a for _, _, _, a, _ in songs if a is not None)
    ok = eligible(plays)

    fact = star.songplays_fact(log, catalog).collect()
    assert len(fact) == sum(records_per_artist[p[0]] for p in ok if p[0] is not None)
    assert sorted(r["songplay_id"] for r in fact) == list(range(1, len(fact) + 1))
    again = star.songplays_fact(log.repartition(3), catalog.repartition(2)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, fact))

    assert star.songplays_keep_unmatched(log, catalog).count() == len(ok)
    assert star.songplays_by_song(log, catalog).count() <= len(ok)

    songs_dim = star.songs_dimension(catalog).collect()
    assert len({r["song_id"] for r in songs_dim}) == len(songs_dim)
    valid_ids = {s for s, t, a_id, _, _ in songs if s and t and a_id}
    assert {r["song_id"] for r in songs_dim} == valid_ids

    users = star.users_dimension(log).collect()
    texts = {p[2] for p in plays if p[5] == "NextSong" and p[2] not in ("", None)}
    assert len(users) == len(texts)

    times = {r["start_time"] for r in star.time_dimension(log).collect()}
    assert len(times) == len({p[6] for p in plays if p[5] == "NextSong" and p[6] is not None})
    fact_times = {r["start_time"] for r in star.time_dimension_fact_only(log, catalog).collect()}
    assert fact_times <= times
