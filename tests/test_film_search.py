"""The film index and the distance between actors, against plain Python on made-up films."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import pytest
import regex

from corbel import schemas
from corbel.plans import film_search


def film(spark, rows):
    names = schemas.FILMS.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schemas.FILMS)


def test_search_index(spark):
    texts = [("1", "L'Été 42", "été ete ÉTÉ"), ("1", "L'Été 42", "été ete ÉTÉ"), ("1", "Other", None), ("2", None, "café, ΣΑΣ.Α"), ("3", "", None), (None, "lost", "lost"), ("4", "été_été", "١٢ ½")]
    occurrences = Counter()
    for id_, title, summary in set(texts) - {(None, "lost", "lost")}:
        for text in (title, summary):
            occurrences.update((id_, w.lower()) for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or ""))
    films = Counter(word for _, word in occurrences)
    got = {(r.idFilm, r.word): (r.occurrences, r.films, r.weight) for r in film_search.film_search_index(film(spark, [dict(id=i, title=t, summary=s) for i, t, s in texts])).collect()}
    assert got.keys() == occurrences.keys()
    for (id_, word), n in occurrences.items():
        assert got[id_, word] == (n, films[word], pytest.approx(n * math.log(4 / films[word])))


def separations(casts: list[set[str]], start: str) -> dict:
    films_of = defaultdict(list)
    for cast in casts:
        for actor in cast:
            films_of[actor].append(cast)
    found, queue = {start: 0}, deque([start])
    while queue:
        actor = queue.popleft()
        for other in {a for cast in films_of[actor] for a in cast} - found.keys():
            found[other] = found[actor] + 1
            queue.append(other)
    return {actor: found.get(actor) for cast in casts for actor in cast}


def test_separation_along_chains_and_cycles(spark):
    chain = [{f"a{i}", f"a{i + 1}"} for i in range(9)]
    casts = chain + [{"a9", "b1"}, {"a0", "b1", "b2"}, {"x", "y"}, {"alone"}, set()]
    rows = [dict(id=None, actors=[(a, "role") for a in sorted(cast)] + [(None, "unknown")]) for cast in casts] + [dict(id="n", actors=None)]
    films = film(spark, rows + rows[:2])
    for start in ("a0", "a3", "nobody"):
        got = {r.idActeur: r.separation for r in film_search.artist_separation(films, start).collect()}
        assert got == separations(casts, start)
