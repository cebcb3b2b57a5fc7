import pytest

from tests.oracle import assert_same
from tidewater.plans import chat as CH
from tidewater.plans import login as LG

CASES = [
    (LG.login_fail_consecutive, LG.LOGIN_FAIL_CONSECUTIVE_SQL),
    (LG.login_time_formats, LG.LOGIN_TIME_FORMATS_SQL),
    (CH.chat_keyword_spam, CH.CHAT_KEYWORD_SPAM_SQL),
    (CH.chat_repeat_spam, CH.CHAT_REPEAT_SPAM_SQL),
    (CH.chat_user_labels, CH.CHAT_USER_LABELS_SQL),
    (CH.chat_last_token_forward, CH.CHAT_LAST_TOKEN_FORWARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def brute_force_timer(rows, wait=2, n=2):
    """Direct reading of the timer rules, one user at a time."""
    out = []
    by_user = {}
    for r in rows:
        if r["user_id"] is None or r["event_time"] is None:
            continue
        by_user.setdefault(r["user_id"], []).append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r["event_time"], r["log_offset"]))
        lst, deadline = [], None
        for r in rs:
            kind = r["event_type"]
            if kind not in ("fail", "success"):
                continue
            t = r["event_time"]
            if lst and t > deadline:
                if len(lst) >= n:
                    out.append((user, lst[0], lst[-1], len(lst)))
                lst = []
            if kind == "fail":
                if not lst:
                    deadline = t + wait
                lst.append(t)
            else:
                lst = []
        if len(lst) >= n:
            out.append((user, lst[0], lst[-1], len(lst)))
    return sorted(out, key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("chunk", [None, 5, 3600])
def test_timer_matches_brute_force(spark, request, which, chunk):
    d = request.getfixturevalue(which)
    logins = spark.read.parquet(f"{d}/login_events.parquet")
    got = sorted(map(tuple, LG.failure_timer(logins, chunk=chunk).collect()), key=str)
    assert got == brute_force_timer([r.asDict() for r in logins.collect()])


def test_timer_fixture_case(spark):
    # Made-up logins, arriving out of order: fail t, fail t+1, success t+5, late fail t+3.
    t = 1558430842
    rows = [(1, "1035", "fail", t), (2, "1035", "fail", t + 1), (3, "1035", "success", t + 5),
            (4, "1035", "fail", t + 3)]
    df = spark.createDataFrame(rows, "log_offset long, user_id string, event_type string, "
                                     "event_time long")
    assert [tuple(r) for r in LG.failure_timer(df).collect()] == [("1035", t, t + 1, 2)]


@pytest.mark.parametrize("chunk", [5, 7, 60])
def test_consecutive_chunking_is_exact(spark, odd_dir, chunk):
    logins = spark.read.parquet(f"{odd_dir}/login_events.parquet")
    base = sorted(map(tuple, LG.consecutive_failures(logins, chunk=None).collect()), key=str)
    got = sorted(map(tuple, LG.consecutive_failures(logins, chunk=chunk).collect()), key=str)
    assert got == base


def test_keyword_fixture_case(spark):
    # Made-up chat: user 1 sends the keyword five times in 9 s, user 2 once.
    rows = [(i, "r", "1", None, "TMD", 1618498576000 + 2000 * i) for i in range(5)]
    rows += [(9, "r", "2", None, "TMD", 1618498576000)]
    df = spark.createDataFrame(rows, "msg_id long, room_id string, user_id string, ip string, "
                                     "msg string, ts long")
    got = [tuple(r) for r in CH.keyword_bursts(df).collect()]
    assert got == [("1", 0, 1618498576000)]
    assert CH.keyword_bursts(df, chunk=10_000).count() == 1


def test_timer_follows_a_client_that_never_stops_failing(spark):
    # Made-up logins: one user fails every second for 5000 seconds, sometimes twice.
    rows = [(i, "7", "fail", 1_000_000 + i - i // 50) for i in range(5000)]
    df = spark.createDataFrame(rows, "log_offset long, user_id string, event_type string, event_time long")
    want, held = [], []
    for _, _, _, t in rows:
        if held and t > held[0] + 2:
            want.append(("7", held[0], held[-1], len(held)))
            held = []
        held.append(t)
    want += [("7", held[0], held[-1], len(held))] if len(held) > 1 else []
    assert sorted(map(tuple, LG.failure_timer(df, chunk=60).collect())) == want
