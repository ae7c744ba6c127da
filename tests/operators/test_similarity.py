import random
from fractions import Fraction
from itertools import combinations

import pytest

from crmflow.operators.similarity import find_similar_pairs
from tests.builders import make_df, collect_rows


def generate_names():
    rng = random.Random(3)
    names = {(1, "aaa"), (1, "aaaa"), (2, "aaa"), (1, "abcde"), (1, "abcdefg")}
    for length in [*range(3, 40), 3000]:
        base = "".join(rng.choices("abcdefg \N{GRINNING FACE}", k=length))
        for _ in range(6):
            pos = rng.randrange(length)
            variant = (
                base[:pos]
                + rng.choice("xy")
                + base[pos + 1 :]
                + rng.choice(["", " ltd"])
            )
            names.add((rng.choice([1, 1, 2]), variant))
    return sorted(names)


def brute_force_similar_pairs(names, threshold):
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)} for _, name in names
    }
    for (scope, a), (other_scope, b) in combinations(names, 2):
        jaccard = Fraction(
            len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b])
        )
        if scope == other_scope and jaccard >= Fraction(str(threshold)):
            yield scope, a, b, float(jaccard)


@pytest.mark.parametrize(
    ("threshold", "block_names"), [(0.6, 2000), (0.6, 2), (0.3, 5), (1.0, 5)]
)
def test_similar_pairs_match_brute_force(spark, threshold, block_names):
    names = generate_names()
    names_df = make_df(spark, "account int, name string", names)
    pairs_df = find_similar_pairs(names_df, "account", threshold, block_names)
    assert collect_rows(pairs_df) == list(brute_force_similar_pairs(names, threshold))
