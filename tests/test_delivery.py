"""Delivered-line parsing, quarantine, audit and merges against plain-Python versions of the rules."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime, timedelta

import pandas as pd
import pytest
from reelrank.plans import delivery as jobs
from reelrank.sources import read_movie_lines, read_movies, read_rating_lines, read_ratings

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _clean(v):
    if v.endswith("\r"):
        v = v[:-1]
    if v.startswith("\ufeff"):
        v = v[1:]
    return v


def _int64(t):
    if INT.fullmatch(t) and -(2 ** 63) <= int(t) < 2 ** 63:
        return int(t)
    return None


def parse_rating(value):
    line = _clean(value)
    if line == "" or line == "userId,movieId,rating,timestamp":
        return ("skipped", None, None)
    f = [x.strip(" \t") for x in line.split(",")]
    if len(f) < 3:
        return ("rejected", "too_few_fields", None)
    u, m = _int64(f[0]), _int64(f[1])
    if u is None:
        return ("rejected", "bad_user_id", None)
    if m is None:
        return ("rejected", "bad_movie_id", None)
    r = float(f[2]) if DEC.fullmatch(f[2]) else None
    if r is None or math.isinf(r) or math.isnan(r):
        return ("rejected", "bad_rating", None)
    ts = None
    if len(f) >= 4 and _int64(f[3]) is not None:
        ts = datetime(1970, 1, 1) + timedelta(seconds=int(f[3]))
    return ("loaded", None, (u, m, r, ts))


def split_csv(line):
    """Quote-aware split; None when a quoted field never closes."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k + 1])
                    j = k + 2
                    continue
                buf.append(line[j:k])
                i = k + 1
                break
            if i < n and line[i] != ",":
                return None
            fields.append("".join(buf))
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1


def parse_movie(value):
    line = _clean(value)
    if line == "" or line == "movieId,title,genres":
        return ("skipped", None, None)
    f = split_csv(line)
    if f is None:
        return ("rejected", "unclosed_quote", None)
    if len(f) < 3:
        return ("rejected", "too_few_fields", None)
    m = _int64(f[0].strip(" "))
    if m is None:
        return ("rejected", "bad_movie_id", None)
    return ("loaded", None, (m, f[1], f[2]))


def _naive(ts):
    if ts is None or pd.isna(ts):
        return None
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


def test_file_summary_covers_every_line(spark, data_root):
    data = os.path.join(data_root, "odd")
    s = jobs.delivery_file_summary(spark, data).collect()
    assert s
    for r in s:
        assert r.n_good + r.n_skipped + r.n_rejected == r.n_lines
    total = sum(r.n_lines for r in s)
    assert total == read_rating_lines(spark, data).count() + read_movie_lines(spark, data).count()


def test_upsert_ratings_matches_plain_python(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    stored = read_ratings(spark, data).toPandas()
    lines = read_rating_lines(spark, data).collect()
    best = {}
    epoch = datetime(1970, 1, 1)

    def consider(key, cand):
        if key not in best or cand[0] > best[key][0]:
            best[key] = cand

    for r in stored.itertuples():
        if pd.isna(r.movie_id) or pd.isna(r.rating):
            continue
        at = _naive(r.rated_at)
        order = (at is not None, at or epoch, 0, _naive(r.received_at), "", 0, r.rating)
        consider((int(r.user_id), int(r.movie_id)), (order, r.rating, at, "stored"))
    for r in lines:
        outcome, _, row = parse_rating(r.value)
        if outcome != "loaded":
            continue
        u, m, rating, at = row
        order = (at is not None, at or epoch, 1, epoch, r.file, r.line_no, rating)
        consider((u, m), (order, rating, at, "delivered"))
    want = sorted((k[0], k[1], v[1], v[2], v[3]) for k, v in best.items())
    got = sorted((r.user_id, r.movie_id, r.rating, _naive(r.rated_at), r.source)
                 for r in jobs.upsert_ratings(spark, data).collect())
    assert got == want


def test_upsert_movies_matches_plain_python(spark, data_root):
    data = os.path.join(data_root, "odd")
    delivered = {}
    for r in read_movie_lines(spark, data).collect():
        outcome, _, row = parse_movie(r.value)
        if outcome == "loaded":
            m, title, genres = row
            if m not in delivered or (r.file, r.line_no) > delivered[m][0]:
                delivered[m] = ((r.file, r.line_no), title, genres)
    stored = {}
    for r in read_movies(spark, data).collect():
        key = (r.title is None, r.title or "", r.genres is None, r.genres or "")
        if r.movie_id not in stored or key < stored[r.movie_id][0]:
            stored[r.movie_id] = (key, r.title, r.genres)
    want = {m: (v[1], v[2], "delivered") for m, v in delivered.items()}
    for m, v in stored.items():
        want.setdefault(m, (v[1], v[2], "stored"))
    got = {r.movie_id: (r.title, r.genres, r.source) for r in jobs.upsert_movies(spark, data).collect()}
    assert got == want
