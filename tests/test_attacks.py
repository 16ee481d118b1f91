"""Copied reviews, attack episodes, dense brigades, trust and intervals against plain versions."""

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from bombsight.functions import similar_sets
from bombsight.operators import brigades, catalog, copies, episodes, timeline, trust
from bombsight.sources.tables import REVIEW_SCHEMA, read_table

DAY = dt.date(2024, 1, 1)


def review_rows(spark, rows):
    """Made-up reviews from (game, name, rating, day number or None, text)."""
    whole = [(i, g, n, "pc", r, None if d is None else DAY + dt.timedelta(d), "en", "mixed", "normal", t, 0.0) for i, (g, n, r, d, t) in enumerate(rows)]
    return spark.createDataFrame(whole + whole[:3], REVIEW_SCHEMA)


def groups_of(sets, percent):
    """Smallest member of the component of every linked set, comparing all pairs."""
    parent = {key: key for key in sets}

    def find(key):
        return key if parent[key] == key else find(parent[key])

    linked = set()
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            linked |= {a, b}
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {key: find(key) for key in linked}


def test_set_join_finds_every_link(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "CROWD", 3)
    draw, sets = random.Random(3), {}
    for family in range(12):
        base = draw.sample(range(400), 20 + family)
        for _ in range(14):
            own = set(draw.sample(base, len(base) - draw.randrange(4))) | set(draw.sample(range(400), draw.randrange(4)))
            sets[len(sets)] = own
    sets |= {len(sets) + i: set(draw.sample(range(30), 6)) for i in range(60)} | {900: set(), 901: set(), 902: {1}, 903: {1}}
    table = spark.createDataFrame([(key, list(items)) for key, items in sets.items()], "set_id long, items array<long>")
    assert {row["set_id"]: row["group"] for row in similar_sets.similar_groups(table, 80).collect()} == groups_of(sets, 80)


def test_copied_reviews_match_a_comparison_of_all_pairs(spark):
    draw, rows = random.Random(2), []
    words = [a + b for a in ("ra", "to", "mi", "élu") for b in ("ka", "ne", "so", "ß", "x")]
    for game, family in itertools.product("AB", range(5)):
        base = draw.choices(words, k=45)
        for copy in range(6):
            text = list(base)
            text[draw.randrange(45)] = draw.choice(words)
            rows.append((game, f"n{copy % (family + 1)}", 0, 1, (", " if copy % 2 else "1 ").join(text).upper() if copy % 3 else " ".join(text)))
    rows += [("A", "short", 0, 1, "too short to be a copy"), ("A", "other", 0, 1, "too short to be a copy"), ("A", "blank", 0, 1, "")]
    phrases = {}
    for i, (game, *_, text) in enumerate(rows):
        found = re.findall(r"[^\W\d_]+", text.lower())
        phrases[i] = {(game, *phrase) for phrase in zip(found, found[1:], found[2:])} if len(found) >= 10 else set()
    members = defaultdict(set)
    for key, group in groups_of(phrases, 80).items():
        members[group].add(key)
    expected = set()
    for group, keys in members.items():
        names = {rows[key][1] for key in keys}
        expected |= {(key, rows[key][0], rows[key][1], group, len(keys), len(names)) for key in keys if len(names) > 1}
    assert {tuple(row) for row in copies.copied_reviews(review_rows(spark, rows)).collect()} == expected
    assert expected


def test_runs_gain_as_much_as_any_choice_of_runs():
    draw = random.Random(5)
    for _ in range(300):
        days = sorted(draw.sample(range(30), 7))
        weights = [draw.choice([-6, -2, 1, 4, 7, 9]) + draw.random() for _ in days]

        def best_from(place):
            if place == len(days):
                return 0.0
            options, total = [best_from(place + 1)], -episodes.RUN_COST
            for last in range(place, len(days)):
                if last > place and days[last] - days[last - 1] > episodes.LONGEST_STEP:
                    break
                total += weights[last]
                options.append(total + best_from(last + 1))
            return max(options)

        runs = episodes.best_runs(days, weights)
        assert all(b < c for (_, b), (c, _) in zip(runs, runs[1:]))
        assert all(days[i + 1] - days[i] <= episodes.LONGEST_STEP for a, b in runs for i in range(a, b))
        assert math.isclose(sum(sum(weights[a : b + 1]) - episodes.RUN_COST for a, b in runs), best_from(0), abs_tol=1e-9)


def test_episodes_span_the_days_of_an_attack(spark):
    rows = [("G", f"u{i}", 9, i, "") for i in range(0, 200, 2)]
    rows += [("G", f"b{i}", 0, 101 + i % 5, "") for i in range(40)] + [("G", "late", 0, None, ""), ("calm", "u", 9, 1, ""), ("bad", "u", 0, 1, "")]
    (found,) = episodes.bomb_episodes(review_rows(spark, rows)).collect()
    low = 40 / 143  # three rows are stored twice
    assert (found["game"], found["start_date"], found["end_date"]) == ("G", DAY + dt.timedelta(101), DAY + dt.timedelta(105))
    assert (found["n_days"], found["n_reviews"], found["n_low"]) == (5, 42, 40)
    assert math.isclose(found["strength"], 40 * math.log(0.6 / low) + 2 * math.log(0.4 / (1 - low)))


def test_dense_brigades_are_tight_and_share_no_account(spark):
    """Two made-up brigades of regular accounts, and single visitors who hit one of their days."""
    rows = [("G", f"a{i}", 0, 10 * day, "") for i in range(24) for day in range(8)] + [("H", f"b{i}", 1, 10 * day, "") for i in range(22) for day in range(6)]
    rows += [("G", f"visitor{i}", 2, 10 * (i % 8), "") for i in range(60)] + [("H", "a1", 0, 0, ""), ("G", "a1", 9, 5, "")]
    found = brigades.dense_brigades(review_rows(spark, rows)).collect()
    members = defaultdict(set)
    for row in found:
        members[row["brigade"]].add(row["name"])
    assert members == {1: {f"a{i}" for i in range(24)}, 2: {f"b{i}" for i in range(22)}}
    for number in members:
        mine = [row for row in found if row["brigade"] == number]
        size = len(members[number]) + len({(row["game"], row["date"]) for row in mine})
        assert {row["density"] for row in mine} == {len(mine) / size}
    assert brigades.dense_brigades(review_rows(spark, rows).where("name like 'vis%'")).collect() == []


def test_trust_follows_the_stated_rounds(spark):
    draw = random.Random(3)
    rows = [(f"g{draw.randrange(9)}", f"n{draw.randrange(40)}", draw.choice([0, 8, 9, 10]), 1, "") for _ in range(400)]
    scores = {game: np.mean([r for g, _, r, *_ in rows if g == game]) for game in {row[0] for row in rows}}
    for _ in range(50):
        apart = defaultdict(list)
        for game, name, rating, *_ in rows:
            apart[name].append((rating - scores[game]) ** 2)
        trusted = {name: 1 / (1 + np.mean(values)) for name, values in apart.items()}
        new = {game: np.average([r for g, _, r, *_ in rows if g == game], weights=[trusted[n] for g, n, *_ in rows if g == game]) for game in scores}
        change, scores = max(abs(new[game] - scores[game]) for game in scores), new
        if change <= 0.01:
            break
    counts = Counter(row[0] for row in rows) + Counter(row[1] for row in rows)
    expected = {("account", n): v for n, v in trusted.items()} | {("game", g): v for g, v in scores.items()}
    found = trust.reviewer_trust(review_rows(spark, rows)).collect()
    assert {(row["kind"], row["id"]) for row in found} == set(expected) and len(found) == len(expected)
    assert all(row["n_reviews"] == counts[row["id"]] for row in found)
    assert all(math.isclose(row["value"], expected[row["kind"], row["id"]], rel_tol=1e-9) for row in found)


def test_intervals_match_other_redraws_and_do_not_depend_on_order(spark):
    draw = random.Random(8)
    rows = [("many", f"n{int(draw.expovariate(0.02))}", draw.randrange(11), None, "") for _ in range(500)]
    rows += [("one", "only", 3, None, ""), ("one", "only", 8, None, "")]
    table = review_rows(spark, rows)
    found = {row["game"]: row for row in trust.rating_intervals(table.repartition(7)).collect()}
    assert found == {row["game"]: row for row in trust.rating_intervals(table.orderBy("rating").coalesce(1)).collect()}
    assert found["one"]["rating_low"] == found["one"]["rating_high"] == found["one"]["adjusted_rating"] == 5.5
    by_name = defaultdict(list)
    for _, name, rating, *_ in rows[:500] + rows[:3]:
        by_name[name].append(rating)
    sums = np.array([[sum(ratings), len(ratings)] for ratings in by_name.values()])
    totals = np.random.default_rng(1).poisson(1, (20_000, len(sums))) @ sums
    ends = np.quantile(totals[:, 0] / totals[:, 1], [0.01, 0.05, 0.95, 0.99])
    assert ends[0] <= found["many"]["rating_low"] <= ends[1] and ends[2] <= found["many"]["rating_high"] <= ends[3]


def test_typed_names_find_the_nearest_games(spark, odd):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
        return row[-1]

    games = [(g["id"], g["name"]) for g in read_table(spark, odd, "catalog_games").collect()] + [(-1, "Ab"), (-2, "Élan"), (-3, "x"), (-4, " ELAN ")]
    draw, typed = random.Random(6), [(-1, None), (-2, "  "), (-3, "abc"), (-4, "X"), (-5, "y"), (-6, "élan"), (-7, "elam")]
    for number in range(120):
        text = list(draw.choice(games)[1])
        for _ in range(draw.randrange(4)):
            place = draw.randrange(len(text) + 1)
            text[place : place + draw.randrange(2)] = draw.choice(["", "e", "ß", " "])
        typed.append((number, "".join(text).upper() if number % 2 else f" {''.join(text)}"))
    expected = set()
    for query_id, text in typed:
        text = (text or "").strip().lower()
        near = [(distance(text, name.strip().lower()), game_id, name) for game_id, name in games]
        near = [match for match in near if match[0] <= 2 and 2 * match[0] < len(text)]
        expected |= {(query_id, game_id, name, errors) for errors, game_id, name in near if errors == min(near)[0]}
    found = catalog.resolve_game_names(spark.createDataFrame(typed, "query_id long, query string"), spark.createDataFrame(games, "id long, name string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
