"""Hierarchical navigable small-world graph over the unit vectors of one shard.

Vectors that are close to a node become its members instead of nodes, so a group
of near copies is one node or a few, however large it is. Searches are done for
many vectors at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Neighbours of a node on the ground level (half as many above), and the candidates they are chosen from.
NEIGHBOURS, CHOICE = 24, 32
#: Vectors that are inserted or searched together, and beam entries that are followed in one step.
TOGETHER, FOLLOWED = 512, 4
#: Audited searches, and the part of them that must succeed.
AUDITS, RECALL = 256, 0.995


@dataclass
class Level:
    """Nodes of one level: their numbers, and the places of their neighbours on the level (-1: none)."""

    nodes: np.ndarray
    links: np.ndarray


@dataclass
class SmallWorld:
    """``home`` has the node of each vector, as a place on the ground level; ``beam`` is a width that passed the audit."""

    vectors: np.ndarray
    reach: float
    home: np.ndarray = None
    levels: list[Level] = field(default_factory=list)
    beam: int = 32


def build(vectors: np.ndarray, closeness: float, threshold: float, seed: int = 11) -> SmallWorld:
    """A graph that finds, for any unit vector, all nodes with a member at ``threshold`` or more.

    Members have a cosine of ``closeness`` or more with their node, so such a node
    is at most the sum of both angles away.
    """
    reach = np.cos(np.arccos(threshold) + np.arccos(closeness))
    draw = np.random.default_rng(seed)
    world = SmallWorld(vectors, float(reach), np.full(len(vectors), -1, np.int32))
    height = np.floor(-np.log(draw.random(len(vectors))) / np.log(NEIGHBOURS / 2)).astype(int)
    order = draw.permutation(len(vectors))
    for start in range(0, len(vectors), TOGETHER):
        _insert(world, order[start : start + TOGETHER], height, closeness)
    _audit(world, threshold, draw)
    return world


def search(world: SmallWorld, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) whose cosine is within reach. A beam that is full of them is widened."""
    found, waiting, beam = [], np.arange(len(queries)), world.beam
    while len(waiting):
        full = []
        for start in range(0, len(waiting), TOGETHER):
            some = waiting[start : start + TOGETHER]
            nodes, near = _beam_search(world, queries[some], beam, 0)
            within = near >= world.reach
            again = within.all(axis=1) & (beam < len(world.levels[0].nodes))
            row, place = np.nonzero(within & ~again[:, None])
            found.append(np.stack([some[row], nodes[row, place]]))
            full.append(some[again])
        waiting, beam = np.concatenate(full), 2 * beam
    pairs = np.concatenate(found, axis=1) if found else np.empty((2, 0), int)
    return pairs[0], pairs[1]


def _audit(world: SmallWorld, threshold: float, draw: np.random.Generator) -> None:
    """Widen the beam until vectors at the threshold from some nodes find them."""
    ground = world.levels[0].nodes
    goals = draw.choice(len(ground), min(AUDITS, len(ground)), replace=False)
    near = world.vectors[ground[goals]]
    aside = draw.standard_normal(near.shape).astype(near.dtype)
    aside -= near * (aside * near).sum(axis=1, keepdims=True)
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    queries = threshold * near + np.sqrt(1 - threshold**2) * aside / np.where(length > 0, length, 1)
    while world.beam < len(ground):
        nodes, _ = _beam_search(world, queries, world.beam, 0)
        if (nodes == goals[:, None]).any(axis=1).mean() >= RECALL:
            return
        world.beam *= 2


def _beam_search(world: SmallWorld, queries: np.ndarray, width: int, target: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best places of level ``target`` for each query, and their cosines, best first."""
    entry = np.zeros((len(queries), 1), np.int64)
    for depth in range(len(world.levels) - 1, target - 1, -1):
        level = world.levels[depth]
        places, near = _walk(world.vectors[level.nodes], level.links, queries, entry, width if depth == target else 1)
        if depth > target:
            below = world.levels[depth - 1].nodes
            # Nodes of a level are in ascending order on each, so a place below is found by search.
            entry = np.searchsorted(below, level.nodes[places[:, :1]])
    return places, near


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(queries))
    if width >= len(points):
        near = queries @ points.T
        places = np.argsort(-near, axis=1)
        return places, np.take_along_axis(near, places, 1)
    seen = np.zeros((len(queries), len(points)), bool)
    seen[rows[:, None], entry] = True
    places = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), -np.inf, points.dtype)
    places[:, :1], near[:, :1] = entry[:, :1], np.einsum("qd,qd->q", queries, points[entry[:, 0]])[:, None]
    followed = places < 0
    while True:
        busy = rows[~followed.all(axis=1)]
        if not len(busy):
            return places, near
        open_ = np.where(followed[busy], -np.inf, near[busy])
        next_ = np.argsort(-open_, axis=1)[:, :FOLLOWED]
        usable = np.take_along_axis(open_, next_, 1) > -np.inf
        followed[busy[:, None], next_] = True
        reached = np.where(usable[:, :, None], links[places[busy[:, None], next_]], -1).reshape(len(busy), -1)
        reached.sort(axis=1)
        fresh = (reached >= 0) & ~seen[busy[:, None], reached]
        fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
        seen[busy[:, None], np.where(fresh, reached, places[busy, :1])] = True
        row, column = np.nonzero(fresh)
        cosines = np.full(reached.shape, -np.inf, points.dtype)
        cosines[row, column] = np.einsum("pd,pd->p", points[reached[row, column]], queries[busy[row]])
        every = np.concatenate([near[busy], cosines], axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :width]
        near[busy] = np.take_along_axis(every, best, 1)
        places[busy] = np.take_along_axis(np.concatenate([places[busy], np.where(fresh, reached, -1)], axis=1), best, 1)
        followed[busy] = np.take_along_axis(np.concatenate([followed[busy], ~fresh], axis=1), best, 1)


def _insert(world: SmallWorld, batch: np.ndarray, height: np.ndarray, closeness: float) -> None:
    """Make each vector of the batch a member of a close node, or a node itself."""
    vectors = world.vectors[batch]
    leader = np.full(len(batch), -1)
    if world.levels:
        places, near = _beam_search(world, vectors, CHOICE, 0)
        close = near[:, 0] >= closeness
        leader[close] = world.levels[0].nodes[places[close, 0]]
    among = vectors @ vectors.T
    free = leader < 0
    for i in np.flatnonzero(free):
        if leader[i] < 0:
            followers = (among[i] >= closeness) & (leader < 0)
            leader[followers | (np.arange(len(batch)) == i)] = batch[i]
    world.home[batch] = leader
    added = batch[leader == batch]
    for depth in range(int(height[added].max(initial=-1)) + 1):
        _add_to_level(world, depth, np.sort(added[height[added] >= depth]))


def _add_to_level(world: SmallWorld, depth: int, added: np.ndarray) -> None:
    most = NEIGHBOURS if depth == 0 else NEIGHBOURS // 2
    if depth == len(world.levels):
        world.levels.append(Level(np.empty(0, np.int64), np.empty((0, most), np.int64)))
    level, vectors = world.levels[depth], world.vectors[added]
    among = vectors @ vectors.T
    np.fill_diagonal(among, -np.inf)
    candidates = added[np.argsort(-among, axis=1)[:, :CHOICE]]
    if len(level.nodes):
        places, _ = _beam_search(world, vectors, CHOICE, depth)
        candidates = np.concatenate([np.where(places >= 0, level.nodes[places], -1), candidates], axis=1)
    chosen = _spread(world.vectors, added, candidates, most)

    # Places move as the new nodes are sorted in.
    nodes = np.sort(np.concatenate([level.nodes, added]))
    links = np.full((len(nodes), most), -1)
    links[np.searchsorted(nodes, level.nodes)] = np.where(level.links >= 0, level.nodes[level.links], -1) if len(level.nodes) else -1
    links[np.searchsorted(nodes, added)] = chosen
    # Each chosen neighbour links back, and keeps the best of its links.
    source, target = np.repeat(added, most), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    cosine = np.einsum("pd,pd->p", world.vectors[source], world.vectors[target])
    order = np.lexsort([-cosine, target])
    source, target = source[order], target[order]
    first = np.searchsorted(target, target)
    rank = np.arange(len(target)) - first
    touched, row = np.unique(target, return_inverse=True)
    back = np.full((len(touched), most), -1)
    back[row[rank < most], rank[rank < most]] = source[rank < most]
    at = np.searchsorted(nodes, touched)
    both = np.sort(np.concatenate([links[at], back], axis=1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    links[at] = _spread(world.vectors, touched, both, most)
    world.levels[depth] = Level(nodes, np.where(links >= 0, np.searchsorted(nodes, links), -1))


def _spread(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours for each node from its row of candidates (-1: none).

    Those that are closer to the node than to any neighbour before them come
    first, so that links lead in all directions; the closest others fill up.
    """
    links = np.full((len(nodes), most), -1)
    for start in range(0, len(nodes), TOGETHER):
        some = slice(start, start + TOGETHER)
        near = np.einsum("bkd,bd->bk", vectors[candidates[some]], vectors[nodes[some]])
        near[(candidates[some] < 0) | (candidates[some] == nodes[some, None])] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")[:, :CHOICE]
        options, near = np.take_along_axis(candidates[some], order, 1), np.take_along_axis(near, order, 1)
        points = vectors[options]
        between = points @ points.transpose(0, 2, 1)
        real = near > -np.inf
        taken, room = np.zeros(options.shape, bool), np.full(len(options), most)
        for k in range(options.shape[1]):
            hidden = (taken & (between[:, k] > near[:, k, None])).any(axis=1)
            taken[:, k] = real[:, k] & ~hidden & (room > 0)
            room -= taken[:, k]
        first = np.argsort(~taken * 2 + ~real, axis=1, kind="stable")[:, :most]
        links[some, : first.shape[1]] = np.where(np.take_along_axis(real, first, 1), np.take_along_axis(options, first, 1), -1)
    return links
