"""Forms of assignment, texts that could take forever, and spans against the plain patterns.

None of the values here is a real credential.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import pytest

from tillwatch.llm import jobs, secret_scan

VALUE = "kJ8x2Qp9Lm4z"


@pytest.mark.parametrize(
    "text",
    [
        f'db_pwd = """{VALUE}"""', f"<db_pwd>{VALUE}</db_pwd>", f'setPwd("{VALUE}")', f"pwd: |\n  {VALUE}\nx: 1", f'db_pwd = (\n  "{VALUE}"\n)', f'a, db_pwd = "u1", "{VALUE}"',
        f'k = "{VALUE}"\ncfg.pwd = self.k', f'{{"user": "u", "db_pwd": "{VALUE}", "z": "QQww33ee44rr"}}', f'f(a, pwd="{VALUE}")', f'const dbPwd: string = "{VALUE}";', f'conf["db_pwd"] = "{VALUE}"',
        f'"pwd" => "{VALUE}"', f"it's db_pwd = '{VALUE}'", f'base = "{VALUE}"\ndb_pwd = base', f"K={VALUE}\nexport DB_PWD=${{K}}",
    ],
)
def test_literals_that_reach_telling_names(text):
    assert [text[a:b] for a, b, _ in secret_scan.secrets(text)] == [VALUE]


@pytest.mark.parametrize(
    "text",
    ["a=" * 200_000 + "pwd", "x = 'q1w2'\n" + "x = x + x\n" * 20_000 + "pwd = x", "pwd = " + '\\"' * 200_000, "pwd=(" * 40_000, "pwd: |\n" * 50_000, "<pwd>" * 50_000, "a," * 100_000 + "pwd=1", "pwd=" + "a1=" * 100_000],
    ids=range(8),
)
def test_time_grows_with_the_text(text):
    start = time.process_time()
    secret_scan.secrets(text)
    assert time.process_time() - start < 15


def plain(text):
    """Spans of the three patterns, each with its least length."""
    patterns = [
        ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    found = [(m.start(), k, m.end(), name) for k, (name, pattern, group, least) in enumerate(patterns) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [f"{name}:{start}:{end}" for start, _, end, name in sorted(found)]


def test_patterns_on_random_text(spark, tmp_path):
    """Counts and digests of the job, on text put together from parts of secrets."""
    pick = random.Random(11)
    parts = ["password", "PassWd", "tok", "en", "api_key", "ApiKey", "secret", '"', "'", " ", "=", ":", "AKIA", "Q7" * 8, "0f" * 11, "abc", "é", "\n", "-", "ſecret", "Z" * 5]
    rows = [(k, "".join(pick.choices(parts, k=pick.randrange(60)))) for k in range(800)] + [(900, None), (None, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    got = {r.doc_id: r for r in jobs.secret_spans(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        row, want = got[doc_id], plain(text or "")
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]
        assert [s for s in row.spans.split(",") if s and not s.startswith("literal")] == want
