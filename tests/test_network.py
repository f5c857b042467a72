"""Test graph algorithms and the similarity join on cases the sample data lacks: chains, hubs and near-threshold pairs."""

import itertools
from random import Random

import pytest

from linebook.analytics import graph
from linebook.analytics.similarity import generate_candidate_pairs, find_similar_pairs
from tests.support.frames import assert_rows_equal, make_dataframe, record

LINKS_SCHEMA = "src string, dst string"


def make_bidirectional_links(spark, pairs):
    return make_dataframe(
        spark, [link for pair in pairs for link in (pair, pair[::-1])], LINKS_SCHEMA
    )


def test_connected_components_on_long_chain_star_and_pairs(spark, tiny_tasks):
    chain = [f"c{i}" for i in Random(1).sample(range(1_000), 1_000)]
    star = ["hub", *(f"s{i}" for i in range(500))]
    pairs = [(f"p{i}a", f"p{i}b") for i in range(20)]
    links_df = make_bidirectional_links(
        spark,
        [*itertools.pairwise(chain), *(("hub", spoke) for spoke in star[1:]), *pairs],
    )

    components_df = graph.with_label_sizes(graph.connected_components(links_df))
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, *pairs)
        for node in component
    ]
    assert_rows_equal(components_df.select("number", "least", "size"), expected)


def test_shortest_hops_breaks_ties_by_smallest_neighbour(spark):
    ring = itertools.pairwise(["o", "b", "d", "e", "c", "a", "o"])
    links_df = make_bidirectional_links(spark, [*ring, ("a", "b"), ("x", "y")])
    hops_df = graph.shortest_hops(
        links_df, make_dataframe(spark, [("o",)], "number string")
    )
    assert_rows_equal(
        hops_df,
        [
            ("o", 0, None),
            ("a", 1, "o"),
            ("b", 1, "o"),
            ("c", 2, "a"),
            ("d", 2, "b"),
            ("e", 3, "c"),
        ],
    )


def test_label_propagation_separates_cliques_joined_by_bridge(spark):
    pairs = [
        *itertools.combinations("abcd", 2),
        *itertools.combinations("wxyz", 2),
        ("d", "z"),
    ]
    expected = [(node, "a") for node in "abcd"] + [(node, "w") for node in "wxyz"]
    assert_rows_equal(
        graph.propagate_labels(make_bidirectional_links(spark, pairs), iterations=3),
        expected,
    )


@pytest.mark.parametrize("iterations", [1, 4])
def test_page_rank_matches_reference(spark, iterations):
    links = [
        ("a", "b"),
        ("b", "a"),
        ("b", "c"),
        ("c", "sink"),
        ("source", "a"),
        ("source", "sink"),
        ("lone", "end"),
    ]
    nodes = {node for link in links for node in link}
    callees = {
        node: [dst for src, dst in links if src == node] or list(nodes)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(nodes, 0.15 / len(nodes))
        for caller, targets in callees.items():
            for node in targets:
                scores[node] += 0.85 * previous_scores[caller] / len(targets)
    expected = [
        (node, score, sum(dst == node for _, dst in links))
        for node, score in scores.items()
    ]
    assert_rows_equal(
        graph.page_rank(make_dataframe(spark, links, LINKS_SCHEMA), iterations),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.2, 0.4, 0.75, 1.0])
def test_similarity_join_matches_brute_force(spark, tiny_tasks, threshold):
    rng = Random(2)
    communities = [rng.sample(range(120), 18) for _ in range(8)]
    sampled_contacts = [
        rng.sample(rng.choice(communities), rng.randint(6, 18)) for _ in range(80)
    ]
    contacts = {
        f"s{i}": {"common", *map(str, numbers)}
        for i, numbers in enumerate(sampled_contacts)
    }
    contacts |= {
        "twin": contacts["s0"] | set("abcdefghij"),
        "other twin": contacts["s0"] | set("abcdefghij"),
    }
    contacts["switchboard"] = set(map(str, range(500)))

    expected = [
        (
            a,
            b,
            len(contacts_a & contacts_b),
            len(contacts_a & contacts_b) / len(contacts_a | contacts_b),
        )
        for (a, contacts_a), (b, contacts_b) in itertools.combinations(
            sorted(contacts.items()), 2
        )
        if min(len(contacts_a), len(contacts_b)) >= 10
        and len(contacts_a & contacts_b) / len(contacts_a | contacts_b) >= threshold
    ]
    pairs = [(pnum, dnum) for pnum, numbers in contacts.items() for dnum in numbers]
    assert expected
    records_df = make_dataframe(
        spark, [record(seq, *pair) for seq, pair in enumerate(pairs)]
    )
    assert_rows_equal(find_similar_pairs(records_df, threshold), expected)


def test_small_shared_contact_pool_generates_few_candidates(spark):
    rng = Random(3)
    contacts = [
        (f"s{i}", str(number))
        for i in range(1_000)
        for number in rng.sample(range(200), 12)
    ]
    candidates_df = generate_candidate_pairs(
        make_dataframe(spark, contacts, "pnum string, dnum string"),
        0.4,
        10,
        recall=0.999,
    )
    assert candidates_df.count() < 0.03 * (1_000 * 999 / 2)


def test_shared_service_numbers_generate_no_candidates(spark):
    services = ["mailbox", "hotline", "balance"]
    contacts = [
        (f"s{i}", dnum)
        for i in range(300)
        for dnum in [*services, *(f"{i}-{n}" for n in range(8))]
    ]
    contacts += [("twin", dnum) for pnum, dnum in contacts if pnum == "s0"]
    candidates_df = generate_candidate_pairs(
        make_dataframe(spark, contacts, "pnum string, dnum string"),
        0.4,
        10,
        recall=0.999,
    )
    assert_rows_equal(candidates_df.distinct(), [("s0", "twin", 11, 11)])


def test_similarity_join_handles_mix_of_rare_and_popular_contacts(spark, tiny_tasks):
    rng = Random(4)
    contacts = {
        f"s{i}": {f"popular{n}" for n in rng.sample(range(14), rng.randint(0, 12))}
        | {f"{i // 5}-{n}" for n in rng.sample(range(14), rng.randint(0, 12))}
        for i in range(150)
    }
    expected = [
        (
            a,
            b,
            len(contacts_a & contacts_b),
            len(contacts_a & contacts_b) / len(contacts_a | contacts_b),
        )
        for (a, contacts_a), (b, contacts_b) in itertools.combinations(
            sorted(contacts.items()), 2
        )
        if min(len(contacts_a), len(contacts_b)) >= 10
        and len(contacts_a & contacts_b) / len(contacts_a | contacts_b) >= 0.4
    ]
    pairs = [(pnum, dnum) for pnum, numbers in contacts.items() for dnum in numbers]
    assert_rows_equal(
        find_similar_pairs(
            make_dataframe(
                spark, [record(seq, *pair) for seq, pair in enumerate(pairs)]
            )
        ),
        expected,
    )
