"""Reference wrapper inference by recursion and brute-force search, for small well-formed pages of p, h2, pre and div."""

import re
from functools import reduce
from typing import NamedTuple


class Node(NamedTuple):
    name: str
    body: tuple = ()
    optional: bool = False
    repeated: bool = False


def collect_descendant_names(node: Node) -> list[tuple[str, bool]]:
    """Return each name reachable through classless divs and groups, and whether it is required along that path."""
    names_per_child = (
        (
            collect_descendant_names(child)
            if child.name in ("div", "group")
            else [(child.name, True)]
        )
        for child in node.body
    )
    return [
        (name, required and not child.optional)
        for child, names in zip(node.body, names_per_child)
        for name, required in names
    ]


def alike(left: Node, right: Node) -> bool:
    if left.name != right.name or left.name not in ("div", "group"):
        return left.name == right.name
    shared = dict(collect_descendant_names(left)).keys() & dict(
        collect_descendant_names(right)
    )
    required = {
        name
        for name, is_required in collect_descendant_names(left)
        + collect_descendant_names(right)
        if is_required
    }
    return len(shared) >= max(1, len(required - shared))


def all_match(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(map(alike, left, right))


def merged(left: Node, right: Node) -> Node:
    body = align_terms(left.body, right.body)
    return Node(
        left.name,
        body,
        left.optional or right.optional,
        left.repeated or right.repeated,
    )


def align_terms(left: tuple, right: tuple) -> tuple:
    """Align two term sequences, at each step choosing the matching pair of positions that skips the fewest terms."""
    for _, j, i in sorted(
        (i + j, j, i) for i in range(len(left)) for j in range(len(right))
    ):
        (left_term, *left_rest), (right_term, *right_rest) = left[i:], right[j:]
        if not alike(left_term, right_term):
            if left_term.name == "group" and all_match(
                left_term.body, right[j:][: len(left_term.body)]
            ):
                right_term = Node("group", right[j:][: len(left_term.body)])
                right_rest = right[j + len(left_term.body) :]
            elif right_term.name == "group" and all_match(
                right_term.body, left[i:][: len(right_term.body)]
            ):
                left_term = Node("group", left[i:][: len(right_term.body)])
                left_rest = left[i + len(right_term.body) :]
            else:
                continue
        return (
            *align_terms(left[:i] + right[:j], ()),
            merged(left_term, right_term),
            *align_terms(tuple(left_rest), tuple(right_rest)),
        )
    return tuple(node._replace(optional=True) for node in left + right)


def collapse_repeats(siblings: list[Node]) -> tuple:
    runs, collapsed = [], ()
    for node in siblings:
        runs.append(
            merged(runs.pop(), node)._replace(repeated=True)
            if runs and alike(runs[-1], node)
            else node
        )
    for node in runs:
        collapsed += (node,)
        for width in range(2, len(collapsed)):
            prefix, suffix = collapsed[:-width], collapsed[-width:]
            n_consumed = 1 if prefix[-1].name == "group" else width
            previous_group = (
                prefix[-1] if n_consumed == 1 else Node("group", prefix[-width:])
            )
            if all(term.name != "group" for term in suffix) and all_match(
                previous_group.body, suffix
            ):
                collapsed = (
                    *prefix[:-n_consumed],
                    merged(previous_group, Node("group", suffix))._replace(
                        repeated=True
                    ),
                )
                break
    return collapsed


def parsed(page: str) -> Node:
    stack = [("group", [])]
    for tag, text in re.findall("<([^>]*)>|([^<]+)", page):
        if text:
            stack[-1][1].append(Node("#text"))
        elif tag.startswith("/"):
            name, body = stack.pop()
            stack[-1][1].append(Node(name, collapse_repeats(body)))
        else:
            stack.append((tag.replace(" class=", "."), []))
    return Node("group", collapse_repeats(stack[0][1]))


def written(node: Node) -> str:
    inner = " ".join(map(written, node.body)) or node.name
    if node.name not in ("group", "#text"):
        inner = f"<{node.name}>{inner}</{node.name.split('.')[0]}>"
    quantifier = ["", "?", "+", "*"][node.optional + 2 * node.repeated]
    return f"({inner}){quantifier}" if quantifier else inner


def infer(pages: list[str]) -> str:
    return written(reduce(merged, map(parsed, pages)))
