"""Brute-force reference implementations of the library's algorithms in pure Python."""

import itertools
import math
from collections import Counter, defaultdict
from fractions import Fraction

from tripleloom.queries.inputs import TYPE


def distinct_non_null_rows(rows):
    return {row for row in rows if None not in row}


def links(graph):
    return [(s, p, o) for s, p, o in graph if p != TYPE and not o.startswith('"')]


def classes(graph):
    classes_by_subject = defaultdict(set)
    for s, p, o in graph:
        if p == TYPE:
            classes_by_subject[s].add(o)
    return classes_by_subject


def split_terms(text, separators):
    """Split text into terms. A term with an unterminated quote is returned as None."""
    terms, current, quoted, escaped = [], "", False, False
    for char in text:
        if not quoted and char in separators:
            terms, current = terms + [current] * bool(current), ""
            continue
        current += char
        if escaped:
            escaped = False
        elif quoted and char == "\\":
            escaped = True
        elif char == '"':
            quoted = not quoted
    terms += [None] if quoted else [current] * bool(current)
    return [f"<{term}>" if term and term.startswith("http") else term for term in terms]


def statements(lines):
    stripped_lines = [(line or "").strip(" \t") for line in lines]
    parsed = [
        tuple(split_terms(text.removesuffix("."), " \t")[:3])
        for text in stripped_lines
        if not text.startswith("#")
    ]
    return [terms for terms in parsed if len(terms) == 3 and None not in terms]


def query_patterns(text):
    if "{" not in text or text.rfind("}") < text.find("{"):
        return None
    tokens = split_terms(text[text.find("{") + 1 : text.rfind("}")], " \t\n\r\f\v")
    patterns = [[]]
    for token in tokens[:-1] if tokens[-1:] == ["."] else tokens:
        patterns.append([]) if token == "." else patterns[-1].append(token)
    if None in tokens or any(len(pattern) != 3 for pattern in patterns):
        return None
    return [(s, TYPE if p in ("a", "rdf:type") else p, o) for s, p, o in patterns]


def match_patterns(graph, patterns):
    bindings = [{}]
    for pattern in patterns:
        join_vars = [t for t in pattern if bindings and t in bindings[0]]
        matches_by_key = defaultdict(list)
        for row in (
            graph
            if pattern[1].startswith("?")
            else (row for row in graph if row[1] == pattern[1])
        ):
            row_binding = {
                t: value for t, value in zip(pattern, row) if t.startswith("?")
            }
            if tuple(row_binding.get(t, t) for t in pattern) == row:
                matches_by_key[tuple(row_binding[t] for t in join_vars)].append(
                    row_binding
                )
        bindings = [
            binding | row_binding
            for binding in bindings
            for row_binding in matches_by_key[tuple(binding[t] for t in join_vars)]
        ]
    return bindings


def build_adjacency(edges):
    adjacency = defaultdict(list)
    for edge in edges:
        adjacency[edge[0]].append(edge[-1])
        adjacency[edge[-1]].append(edge[0])
    return adjacency


def bfs(adjacency, source):
    """Return {vertex: (depth, number of shortest paths)} for each vertex reachable from ``source``."""
    visited, frontier, depth = {}, {source: 1}, 0
    while frontier:
        visited |= {vertex: (depth, n_paths) for vertex, n_paths in frontier.items()}
        next_frontier = Counter()
        for vertex, n_paths in frontier.items():
            for neighbor in adjacency.get(vertex, ()):
                if neighbor not in visited:
                    next_frontier[neighbor] += n_paths
        frontier, depth = next_frontier, depth + 1
    return visited


def brandes_dependencies(adjacency, source, numeric_type=float):
    visited = bfs(adjacency, source)
    delta = dict.fromkeys(visited, numeric_type(0))
    for vertex in reversed(visited):
        depth, n_paths = visited[vertex]
        for neighbor in adjacency.get(vertex, ()):
            if visited[neighbor][0] == depth + 1:
                delta[vertex] += (
                    numeric_type(n_paths) / visited[neighbor][1] * (1 + delta[neighbor])
                )
    del delta[source]
    return delta


def betweenness(edges, numeric_type=float):
    adjacency = build_adjacency(edges)
    scores = dict.fromkeys(adjacency, numeric_type(0))
    for source in adjacency:
        for vertex, delta in brandes_dependencies(
            adjacency, source, numeric_type
        ).items():
            scores[vertex] += delta / 2
    return scores


def normalize_scores(raw_scores):
    n_pairs = math.comb(max(len(raw_scores) - 1, 0), 2)
    return {
        vertex: score / n_pairs if n_pairs else 0
        for vertex, score in raw_scores.items()
    }


def weighted_shortest_paths(edges, source):
    """Return {vertex: (weight, hops, path)} for (src, dst, weight) edges. Weights must sum without rounding error."""
    shortest = {source: (0, 0, (source,))}
    changed = True
    while changed:
        changed = False
        for src, dst, weight in edges:
            if src in shortest:
                distance, hops, path = shortest[src]
                if (
                    candidate := (distance + weight, hops + 1, (*path, dst))
                ) < shortest.get(dst, (math.inf,)):
                    shortest[dst], changed = candidate, True
    return shortest


def place(graph, class_index, residual_partition):
    class_sets = classes(graph)
    linked_vertices = {vertex for s, _, o in links(graph) for vertex in (s, o)}
    partitioned_triples = set()
    for s, p, o in graph:
        routing_classes = (
            {o}
            if p == TYPE
            else class_sets[s] if o.startswith('"') else class_sets[s] | class_sets[o]
        )
        partitions = {
            partition
            for cls, partition in class_index
            if cls in routing_classes and s in linked_vertices
        }
        partitioned_triples |= {
            (s, p, o, partition) for partition in partitions or {residual_partition}
        }
    return partitioned_triples


def _min_max_scale(values):
    low = min(values.values(), default=0)
    high = max(values.values(), default=0)
    return {
        key: Fraction(value - low) / (high - low) if high > low else 0
        for key, value in values.items()
    }


def assign_classes(candidates, loads, n_triples, k):
    """Greedily assign (partition, cls, rank, path) candidates; return {cls: partition} and {partition: classes}."""
    target_load = n_triples // k
    slack = target_load // k
    partition_classes = defaultdict(set)
    assignments = {}
    while len(assignments) < len({candidate[1] for candidate in candidates}):
        for partition, cls, _, path in sorted(
            candidates, key=lambda candidate: (candidate[2], candidate[0])
        ):
            merged = partition_classes[partition] | set(path)
            old_load, new_load = (
                sum(loads[member] for member in members)
                for members in (partition_classes[partition], merged)
            )
            if cls not in assignments and (
                merged == partition_classes[partition]
                or old_load == 0
                or new_load < target_load + slack
            ):
                assignments[cls], partition_classes[partition] = partition, merged
        slack += max(1, slack // k)
    return assignments, partition_classes


def edited(graph, changes):
    """Return the graph after applying (change_id, op, s, p, o, changed_at, ...) changes in timestamp order."""
    graph = set(graph)
    for _, op, *triple in (
        change[:5]
        for change in sorted(changes, key=lambda change: (change[5], change[0]))
    ):
        if None not in triple and op in ("add", "delete"):
            (graph.add if op == "add" else graph.discard)(tuple(triple))
    return graph


class ReferenceClustering:
    """Build a class index from a graph and its schema, computing every intermediate result with exact fractions."""

    def __init__(self, graph, schema, k):
        self._measure(graph, schema)
        ranked_classes = sorted(
            (cls for cls in self.importance if "http" in cls),
            key=lambda cls: (-self.importance[cls], cls),
        )
        self.centroids = ranked_classes[:k]
        edges = [(src, dst, weight) for src, _, dst, _, _, weight in self.weighted]
        self.paths = {
            (partition, cls): route
            for partition, centroid in enumerate(self.centroids)
            for cls, route in weighted_shortest_paths(edges, centroid).items()
        }
        margins = {
            key: self.importance[self.centroids[key[0]]] - route[0]
            for key, route in self.paths.items()
        }
        self.dep = {
            key: round(margin / self.paths[key][1] ** 2, 9)
            for key, margin in _min_max_scale(margins).items()
            if key[1] not in self.centroids
        }
        self.rank = {}
        for partition in range(k):
            ranked_keys = sorted(
                (key for key in self.dep if key[0] == partition),
                key=lambda key: (-self.dep[key], key),
            )
            self.rank |= {key: rank for rank, key in enumerate(ranked_keys, 1)}
        self._assign(len(graph), k)

    def _measure(self, graph, schema):
        class_sets, objects_by_edge, self.load, instances = (
            classes(graph),
            defaultdict(list),
            Counter(),
            defaultdict(set),
        )
        for s, p, o in links(graph):
            for src, dst in itertools.product(class_sets[s], class_sets[o]):
                objects_by_edge[src, p, dst].append(o)
            for vertex in (s, o):
                for cls in class_sets[vertex]:
                    self.load[cls] += 1
                    instances[cls].add(vertex)
        self.raw_bc = betweenness(schema, Fraction)
        self.bc = normalize_scores(self.raw_bc)
        self.freq = {cls: len(instances[cls]) for cls in self.bc}
        scaled_bc = _min_max_scale(self.bc)
        scaled_freq = _min_max_scale(self.freq)
        self.importance = {cls: scaled_bc[cls] + scaled_freq[cls] for cls in self.bc}
        self.weighted = []
        for a, p, b in schema:
            for src, dst, is_reversed in ((a, b, False), (b, a, True)):
                objects = objects_by_edge[src, p, dst] or objects_by_edge[dst, p, src]
                cc = Fraction(1 + len(self.bc), len(self.bc)) + Fraction(
                    len(set(objects)), len(objects) or 1
                )
                self.weighted.append(
                    (src, p, dst, is_reversed, cc, self.importance[dst] / cc)
                )

    def _assign(self, n_triples, k):
        candidates = [
            (*key, rank, self.paths[key][2]) for key, rank in self.rank.items()
        ]
        self.assigned, partition_classes = assign_classes(
            candidates, self.load, n_triples, k
        )
        self.index = {
            (cls, partition): "replica"
            for partition, members in partition_classes.items()
            for cls in members
        }
        self.index |= dict.fromkeys(self.assigned.items(), "assigned")
        self.index |= {
            (cls, partition): "centroid" for partition, cls in enumerate(self.centroids)
        }
