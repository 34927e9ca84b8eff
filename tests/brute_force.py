"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import json
import re
from collections import Counter, defaultdict

from pyspark.sql.types import ArrayType, DataType, StructType

from postloom.sources.schemas import BOOLEAN, DOUBLE, EXPORT_ROW, INT, STRING


def parse_csv_fields(raw_record: str) -> list[str] | None:
    """Parse one CSV record character by character with strict quoting; return None if it is malformed."""
    fields, field, state = [], "", "start"
    for character in raw_record:
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character == '"' and state != "bare":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            field, state = field + character, "bare"
    return None if state == "quoted" else [*fields, field]


def csv_file(content: str | None) -> list[list[str]] | None:
    """Parse a CSV file into its header and records; return None for malformed quoting or duplicate column names."""
    raw_records, in_quotes = [""], False
    for character in (content or "").removeprefix("\ufeff"):
        in_quotes ^= character == '"'
        if character in "\r\n" and not in_quotes:
            raw_records.append("")
        else:
            raw_records[-1] += character
    records = [parse_csv_fields(raw_record) for raw_record in raw_records if raw_record]
    return (
        None
        if None in records or records and len(set(records[0])) < len(records[0])
        else records
    )


def integer(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def parse_csv_payload(raw_record: str | None) -> dict | None:
    return build_typed_payload(
        None if raw_record is None else parse_csv_fields(raw_record)
    )


def build_typed_payload(values: list[str] | None) -> dict | None:
    if values is None or len(values) != len(EXPORT_ROW):
        return None
    payload = {}
    for field, value in zip(EXPORT_ROW, values):
        if value and field.dataType == INT:
            if integer(value) is None:
                return None
            payload[field.name] = int(value)
        elif value and field.dataType == BOOLEAN:
            if value.lower() not in ("true", "false"):
                return None
            payload[field.name] = value.lower() == "true"
        else:
            payload[field.name] = value or None
    return payload


def parse_json_object(raw_record: str | None) -> dict | None:
    try:
        document = json.loads(raw_record, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def parse_json_post(raw_record: str | None) -> dict | None:
    document = parse_json_object(raw_record)
    schema = {"id": str, "text": str, "edit_history_tweet_ids": list}
    if document is not None and all(
        isinstance(document.get(name), field_type | None)
        for name, field_type in schema.items()
    ):
        return {name: document.get(name) for name in schema}
    return None


def matches_spark_type(value, data_type: DataType) -> bool:
    """Check recursively that a JSON value is null or matches the Spark type."""
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            matches_spark_type(value.get(field.name), field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            matches_spark_type(item, data_type.elementType) for item in value
        )
    if data_type == INT:
        return type(value) is int and integer(str(value)) is not None
    return (
        type(value) in {STRING: [str], BOOLEAN: [bool], DOUBLE: [int, float]}[data_type]
    )


def collect_json_paths(value, path: str | None = None) -> set[tuple[str, str]]:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    paths = set() if path is None else {(path, type_names.get(type(value), "number"))}
    if isinstance(value, dict):
        return paths.union(
            *(
                collect_json_paths(value[key], key if path is None else f"{path}.{key}")
                for key in value
            )
        )
    return (
        paths.union(*(collect_json_paths(item, f"{path}[]") for item in value))
        if isinstance(value, list)
        else paths
    )


def pagerank(weights: dict[tuple[str, str], int], iterations: int) -> dict[str, float]:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def build_adjacency(edges: list[tuple[str, str]]) -> dict[str, Counter]:
    adjacency = defaultdict(Counter)
    for source, target in edges:
        adjacency[source][target] += 1
        adjacency[target][source] += 1
    return adjacency


def components(edges: list[tuple[str, str]]) -> dict[str, str]:
    adjacency = build_adjacency(edges)
    component_by_node = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack.extend(adjacency[node])
    return component_by_node


def detect_communities(edges: list[tuple[str, str]], iterations: int) -> dict[str, str]:
    adjacency = build_adjacency(edges)
    labels = {node: node for node in adjacency}
    for _ in range(iterations):
        votes = {node: Counter({labels[node]: 1}) for node in adjacency}
        for node, neighbours in adjacency.items():
            for neighbour, weight in neighbours.items():
                votes[node][labels[neighbour]] += weight
        labels = {
            node: min((-count, label) for label, count in votes[node].items())[1]
            for node in adjacency
        }
    return labels


def find_nearest_seeds(
    edges: list[tuple[str, str]], seeds: list[str]
) -> dict[str, tuple[int, str]]:
    nearest = {}
    for seed in seeds:
        visited, frontier, hops = set(), {seed}, 0
        while frontier:
            nearest |= {
                node: min(nearest.get(node, (hops, seed)), (hops, seed))
                for node in frontier
            }
            visited |= frontier
            frontier, hops = {
                target for source, target in edges if source in frontier
            } - visited, hops + 1
    return nearest


def with_group_sizes(groups: dict[str, str]) -> list[tuple[str, str, int]]:
    sizes = Counter(groups.values())
    return [(node, group, sizes[group]) for node, group in groups.items()]
