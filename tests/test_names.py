import hashlib
from itertools import combinations, product

from pyspark.sql.functions import col, struct

from playweave.functions.names import accent_insensitive_name_key, name_key
from playweave.operators.alias_matching import propose_aliases
from playweave.operators.spelling import find_single_edit_pairs
from playweave.plans.catalog.variants import learn_alias_matcher
from playweave.plans.inputs import ListeningData
from tests.support import query, rows

NAME_KEY_CASES = {
    "The Vols": ("vols", "vols"),
    "  VOLS,  The ": ("vols", "vols"),
    "the x, the": ("x, the", "x, the"),
    "The The": ("the", "the"),
    "Café ЖУК": ("café жук", "cafe жук"),
    "a\tb, the\n": ("a\tb, the\n", "a\tb, the\n"),
    "The [Untitled]": (None, None),
    "  ": (None, None),
    None: (None, None),
}


def classify_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(longer) > len(shorter):
        deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
        return "length" if shorter in deletions else None
    mismatches = [i for i in range(len(left)) if left[i] != right[i]]
    first = mismatches[0]
    if (
        mismatches == [first, first + 1]
        and left[first : first + 2] == right[first : first + 2][::-1]
    ):
        return "swap"
    return "replace" if mismatches == [first] else None


def is_hidden(bad_id):
    return hashlib.md5(str(bad_id).encode()).hexdigest()[0] in "0123"


def test_name_keys(spark):
    name_col = col("name")
    names_df = spark.createDataFrame(
        [(text,) for text in NAME_KEY_CASES], "name STRING"
    )
    keys_df = names_df.select(
        name_col, struct(name_key(name_col), accent_insensitive_name_key(name_col))
    )
    assert dict(keys_df.collect()) == NAME_KEY_CASES


def test_single_edit_pairs_match_brute_force_on_short_words(spark):
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("a\0𝄞", repeat=size)
    ]
    keys_df = spark.createDataFrame(
        list(enumerate(words)), "key_id BIGINT, name_key STRING"
    )
    actual = sorted(
        (min(a, b), max(a, b), kind)
        for a, b, kind in find_single_edit_pairs(keys_df).collect()
    )
    pairs = (
        (i, j, classify_edit(a, b))
        for (i, a), (j, b) in combinations(enumerate(words), 2)
    )
    assert actual == [pair for pair in pairs if pair[2]]


def test_long_names_are_compared_without_truncation(spark):
    prefix = "abcdefg" * 15_000
    words = [prefix + "xy", prefix + "yx", prefix[1:] + "xy", prefix + "qq"]
    keys_df = spark.createDataFrame(
        list(enumerate(words)), "key_id BIGINT, name_key STRING"
    )
    assert rows(find_single_edit_pairs(keys_df)) == [(0, 1, "swap"), (0, 2, "length")]


def test_matcher_recovers_holdout_aliases_without_leakage(spark, sample_dir, out):
    proposals = rows(learn_alias_matcher(spark, sample_dir, out))
    proposed_targets = {artist: target for artist, target, _ in proposals}
    aliases = dict(query(sample_dir, "SELECT * FROM alias_map"))
    named_artists_sql = "SELECT artist_id FROM catalog_names WHERE trim(artist_name) NOT IN ('', '[untitled]')"
    named_artists = {artist for (artist,) in query(sample_dir, named_artists_sql)}
    train_aliases = [
        (bad_id, good_id)
        for bad_id, good_id in aliases.items()
        if not is_hidden(bad_id)
    ]
    holdout_aliases = [
        pair
        for pair in aliases.items() - set(train_aliases)
        if len(named_artists & set(pair)) == 2
    ]

    assert proposed_targets.keys() == named_artists - dict(train_aliases).keys()
    for artist, target, confidence in proposals:
        assert (confidence is None) == (target is None)
        assert target is None or (
            target in named_artists and target != artist and 0 <= confidence <= 1
        )
    assert sum(
        target is not None for target in proposed_targets.values()
    ) <= 0.15 * len(proposed_targets)
    assert (
        sum(proposed_targets[bad_id] == good_id for bad_id, good_id in holdout_aliases)
        >= len(holdout_aliases) / 2
    )

    data = ListeningData(spark, sample_dir)
    train_aliases_df = spark.createDataFrame(
        train_aliases, "bad_id BIGINT, good_id BIGINT"
    )
    assert (
        rows(propose_aliases(data.names(), train_aliases_df, data.submitted_plays()))
        == proposals
    )
