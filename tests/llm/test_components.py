import random

from dockpulse.llm.components import connected_components
from tests.llm.texts import find_connected_components


def test_connected_components_match_label_propagation(frame, at_any_size):
    rng = random.Random(1)
    path = rng.sample(range(-10, 14), 24)
    star_edges = [(500, leaf) for leaf in range(400, 460)]
    random_edges = [
        (rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(40)
    ]
    edges = [*zip(path, path[1:]), *star_edges, *star_edges[:3], *random_edges, (7, 7)]
    actual = connected_components(
        frame("a LONG, b LONG", *edges, (None, 900)), "id"
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
