"""Which places a story names, compared with the route it was written for."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.functions.text import normal_name, normal_name_py


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit touches the stretch."""
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def names_in(text: str, names: ahocorasick.Automaton) -> set[str]:
    """The names that occur in ``text`` with no letter or digit next to them, those inside longer names too."""
    return {name for last, name in names.iter(text) if _stands_alone(text, last + 1 - len(name), last + 1)}


def automaton_of(names: Iterable[str]) -> ahocorasick.Automaton:
    """A machine that finds all ``names`` (none of them empty) in one pass over a text."""
    found = ahocorasick.Automaton()
    for name in names:
        found.add_word(name, name)
    found.make_automaton()
    return found


def place_mentions(stories: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Places that each story names, leaves out and names without being on its route.

    ``stories`` has call_id, ``text`` and ``places``, the names on its route
    (null for none).  Names and texts are compared in their normal form.  The
    distinct towns of the gazetteer, a fixed table, are held by every task;
    each text is read once, whatever their number.

    Columns: call_id, named, left_out, off_route; each lists distinct normal
    forms by code point with ``|`` between them.
    """
    towns = [r[0] for r in gazetteer.select(normal_name("town").alias("name")).distinct().where("name != ''").collect()]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gazetteer_names = automaton_of(towns)
        for batch in batches:
            rows = []
            for call_id, text, places in batch.itertuples(index=False):
                text = normal_name_py(text) or ""
                route = {normal_name_py(p) for p in places if p is not None} if places is not None else set()
                named = names_in(text, gazetteer_names) if towns else set()
                on_route = route - {""}
                missing = route - (names_in(text, automaton_of(on_route)) if on_route else set())
                rows.append((call_id, *("|".join(sorted(found)) for found in (named, missing, named - route))))
            yield pd.DataFrame(rows, columns=["call_id", "named", "left_out", "off_route"])

    return stories.select("call_id", "text", "places").mapInPandas(compare, "call_id long, named string, left_out string, off_route string")


def stories_with_routes(stories: DataFrame, requests: DataFrame) -> DataFrame:
    """call_id, ``text`` and route ``places`` of each story, from the route that its call asked about."""
    places = F.when(F.col("route") != "", F.split("route", ", "))
    return stories.join(requests.select("call_id", places.alias("places")), "call_id", "left").select("call_id", F.col("content").alias("text"), "places")
