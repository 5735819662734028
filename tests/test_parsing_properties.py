"""Feed time and id parsing against plain-Python readings of the same rules."""

from __future__ import annotations

import datetime as dt
import random
import re

from feedsync.functions import TIMESTAMP_TEXT_PATTERN, parse_feed_id, parse_feed_time


def python_time(text):
    """ISO-8601 date or date-time; offset applied; UTC when no zone; else None."""
    if text is None or not re.fullmatch(TIMESTAMP_TEXT_PATTERN.removeprefix("^").removesuffix(r"\z"), text):
        return None
    m = re.fullmatch(
        r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?", text
    )
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def _texts(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y = rnd.choice([1999, 2000, 2023, 2024, 2100])
        mo = rnd.randint(0, 13)
        d = rnd.randint(0, 32)
        text = f"{y:04d}-{mo:02d}-{d:02d}"
        shape = rnd.random()
        if shape > 0.2:
            sep = rnd.choice(["T", " ", "T"])
            h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
            text += f"{sep}{h:02d}:{mi:02d}"
            if rnd.random() > 0.2:
                text += f":{s:02d}"
                if rnd.random() > 0.5:
                    text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 6)))
            zone = rnd.random()
            if zone > 0.6:
                text += "Z"
            elif zone > 0.3:
                text += f"{rnd.choice('+-')}{rnd.randint(0, 14):02d}:{rnd.choice([0, 30, 45]):02d}"
        if rnd.random() < 0.05:
            text = " " + text
        if rnd.random() < 0.05:
            text = text.replace("-", "/")
        out.append(text)
    return out


def test_time_parsing_matches_python(spark):
    texts = _texts(11, 400) + ["2024-02-29", "2023-02-29", "2024-12-31T23:59:59.999999Z", "2024-01-01T00:00:00+14:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_time("t")).collect()]
    want = [python_time(t) for t in texts]
    mismatches = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    assert not mismatches, mismatches[:5]
    assert sum(w is not None for w in want) > 50


def python_id(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip())
    return value if -(2**63) <= value < 2**63 else None


def test_id_parsing_matches_python(spark):
    rnd = random.Random(5)
    texts = []
    for _ in range(300):
        digits = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 21)))
        text = rnd.choice(["", "+", "-", " "]) + digits + rnd.choice(["", " ", ".5", "x"])
        texts.append(text)
    texts += ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_id("t")).collect()]
    assert got == [python_id(t) for t in texts]
