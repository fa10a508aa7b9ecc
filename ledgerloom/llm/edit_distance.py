"""Whether two texts are within an edit distance, in built-in expressions only.

`levenshtein` takes time in the square of the length, however narrow its band. So for long texts, cheaper ways to edit
one into the other are tried first, and their characters are counted. A pair that neither settles is compared exactly,
between its common ends.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that may differ by no more than this are short enough to be compared at once.
_LOW_EDIT_THRESHOLD = 32
# From this many edits, texts are so long that counting their characters costs far less than comparing them.
_HIGH_EDIT_THRESHOLD = 128
# Any choice of characters gives a lower bound, so large alphabets are counted in part.
_COUNTED_CHARACTERS = 64
# Edit distances are tried within narrow bands first, which settle most pairs at a fraction of the cost.
_BAND_LIMITS = (256, 2048, 2**31 - 1)
# Two texts are cut where they share this many characters, at places that lie at least a stride apart.
_ANCHOR, _SHORTEST_STRIDE = 10, 32
# A stretch that needs more edits than this counts as written anew.
_SEGMENT_EDITS = 64


def within_edit_distance(text: Column, other: Column, allowed: Column) -> Column:
    """Exactly whether the edit distance of the texts is at most `allowed`."""
    return _within_distance_by_word(text, other, allowed) | (
        F.when(
            allowed <= _LOW_EDIT_THRESHOLD, _within_levenshtein(text, other, allowed)
        )
        .when(
            (allowed >= _HIGH_EDIT_THRESHOLD)
            & (_char_count_lower_bound(text, other) > allowed),
            False,
        )
        .otherwise(
            _within_distance_by_segment(text, other, allowed)
            | _within_distance_without_affixes(text, other, allowed)
        )
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`. Behind a lambda, the value is computed once and not for every mention."""
    return F.transform(F.array(value), use)[0]


def _within_levenshtein(text: Column, other: Column, allowed: Column) -> Column:
    return F.call_function("levenshtein", text, other, allowed) >= 0


def _within_distance_by_word(text: Column, other: Column, allowed: Column) -> Column:
    """Whether the edits suffice to rewrite each word that differs from the one in its place."""

    def rewrite(word: Column, other_word: Column) -> Column:
        return F.when(word == other_word, 0).otherwise(
            F.greatest(F.length(word), F.length(other_word)) + 1
        )

    costs = F.zip_with(F.split(text, " "), F.split(other, " "), rewrite)
    return F.aggregate(costs, F.lit(0), lambda total, cost: total + cost) <= allowed


def _char_count_lower_bound(text: Column, other: Column) -> Column:
    """A lower bound on the edit distance: what `text` has too often must go, and what it lacks in length must come."""
    shortfall = F.length(other) - F.length(text)

    def add_surplus(edits: Column, character: Column) -> Column:
        surplus = (
            F.length(F.replace(other, character))
            - F.length(F.replace(text, character))
            - shortfall
        )
        return edits + F.greatest(surplus, F.lit(0))

    words = F.array_join(F.array_distinct(F.split(text, " ")), " ")
    characters = F.array_distinct(F.regexp_extract_all(words, F.lit("."), 0))
    return F.aggregate(
        F.slice(characters, 1, _COUNTED_CHARACTERS),
        F.greatest(shortfall, F.lit(0)),
        add_surplus,
    )


def _within_distance_by_segment(text: Column, other: Column, allowed: Column) -> Column:
    """Whether the edits suffice if both texts are cut where they agree, and each stretch is edited by itself."""

    def cut_at(place: Column, other_place: Column, spare: Column) -> Column:
        return F.struct(
            place.alias("place"), other_place.alias("other_place"), spare.alias("spare")
        )

    def promising(cut: Column, place: Column) -> Column:
        return place - cut.place <= 2 * (cut.spare + _SHORTEST_STRIDE)

    def spare_at(cut: Column, place: Column, other_place: Column) -> Column:
        length = place - cut.place
        other_length = other_place - cut.other_place
        stretch = F.substr(text, cut.place, length)
        other_stretch = F.substr(other, cut.other_place, other_length)
        # The -1 for too many edits wraps round to the greater length.
        edits = F.pmod(
            F.levenshtein(stretch, other_stretch, _SEGMENT_EDITS),
            F.greatest(length, other_length) + 1,
        )
        return cut.spare - F.when(stretch == other_stretch, 0).otherwise(edits)

    def next_cut(cut: Column, place: Column) -> Column:
        def cut_after(found: Column) -> Column:
            other_place = cut.other_place + found
            return F.when(
                found > 0, cut_at(place, other_place, spare_at(cut, place, other_place))
            ).otherwise(cut)

        anchor = F.substr(text, place, F.lit(_ANCHOR))
        length = place - cut.place
        # A text that repeats itself holds the anchor many times, so its unmoved place is tried first.
        unmoved = anchor == F.substr(other, cut.other_place + length, F.lit(_ANCHOR))
        moved = F.position(
            anchor, F.substr(other, cut.other_place + 1, length + cut.spare + _ANCHOR)
        )
        return F.when(
            promising(cut, place),
            _evaluate_once(F.when(unmoved, length).otherwise(moved), cut_after),
        ).otherwise(cut)

    end = F.length(text) + 1
    other_end = F.length(other) + 1
    stride = F.greatest(F.sqrt(end).cast("int"), F.lit(_SHORTEST_STRIDE))
    return F.aggregate(
        F.array_remove(F.sequence(F.lit(0), F.length(text), stride), 0),
        cut_at(F.lit(1), F.lit(1), allowed),
        next_cut,
        lambda cut: promising(cut, end) & (spare_at(cut, end, other_end) >= 0),
    )


def _within_distance_without_affixes(
    text: Column, other: Column, allowed: Column
) -> Column:
    """The exact test. What both texts begin or end with needs no edit and is left out."""

    def common(side: Callable[[Column, Column], Column], most: Column) -> Column:
        def extend(count: Column, bit: Column) -> Column:
            more = count + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                (more <= most) & (side(text, more) == side(other, more)), more
            ).otherwise(count)

        return F.aggregate(
            F.sequence(F.log2(most + 1).cast("int"), F.lit(0)), F.lit(0), extend
        )

    def between(head: Column, tail: Column) -> Column:
        middles = [
            F.substr(whole, head + 1, F.length(whole) - head - tail)
            for whole in (text, other)
        ]
        bands = pairwise((-1, *_BAND_LIMITS))
        trials = (
            (allowed > tried)
            & _within_levenshtein(*middles, F.least(F.lit(band), allowed))
            for tried, band in bands
        )
        return reduce(or_, trials)

    shorter = F.least(F.length(text), F.length(other))
    return _evaluate_once(
        common(F.left, shorter),
        lambda head: _evaluate_once(
            common(F.right, shorter - head), lambda tail: between(head, tail)
        ),
    )
