"""A reader for JSON texts that nest deeper than Spark's own parser can copy.

Spark reads a nested value as text or variant by recursion, down to some hundred levels. The reader here
keeps its own stack, so any depth will do. It only cuts a text into shallow pieces, in one pass; Spark then
parses these like any other payload. ``is_deep`` tells which texts need it, so that others never leave the JVM.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Each nested list opens a bracket, so a text with no more of them can't nest deeper in lists of objects.
DEEP_BRACKETS = 400

TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"|[\[\]{},:]', re.DOTALL)

NODES = "array<struct<depth:int,pos:int,parent:int,list_index:int,below:int,height:int,text:string>>"
ELEMENTS = "array<struct<list_index:int,text:string>>"


def open_brackets(text: Column) -> Column:
    """How many ``[`` a text holds. Told from its bytes, which are known, while characters must be counted."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("["), F.lit("")))


def is_deep(text: Column) -> Column:
    return open_brackets(text) > DEEP_BRACKETS


def _names(token: str, key: str) -> bool:
    return token == f'"{key}"' or ("\\" in token and json.loads(token, strict=False) == key)


class _Node:
    """An object of the tree. ``pieces`` is its own text so far, each object in its list written as 0."""

    __slots__ = ("depth", "pos", "parent", "list_index", "pieces", "since", "below", "height")

    def __init__(self, depth: int, pos: int, parent: int, list_index: int, since: int):
        self.depth, self.pos, self.parent, self.list_index, self.since = depth, pos, parent, list_index, since
        self.pieces, self.below, self.height = [], 0, 0


def tree_pieces(text: str, key: str = "replies") -> list[dict]:
    """The objects of a tree whose children are listed under ``key``, parents first, each with its own text.

    ``pos`` counts the objects of a level from left to right, ``parent`` is an index into the result (null for the
    root), ``below`` and ``height`` are the number of objects and of levels beneath.
    """
    nodes: list[_Node] = []
    width: dict[int, int] = {}  # objects found on each level
    # one frame for each open bracket: the node whose object or list it opens (else -1), whether it is that list, elements before
    stack: list[list] = []
    name = last = ""
    for m in TOKEN.finditer(text):
        token, at = m[0], m.start()
        if token == ":":
            name = last
        elif token == ",":
            if stack:
                stack[-1][2] += 1
        elif token in ("{", "["):
            owner, listed, index = stack[-1] if stack else (-1, token == "{", 0)
            if token == "{" and listed:
                depth = nodes[owner].depth + 1 if stack else 0
                if stack:
                    nodes[owner].pieces.append(text[nodes[owner].since : at] + "0")
                nodes.append(_Node(depth, width.get(depth, 0), owner, index, at))
                width[depth] = width.get(depth, 0) + 1
                stack.append([len(nodes) - 1, False, 0])
            else:
                opens = token == "[" and owner >= 0 and not listed and _names(name, key)
                stack.append([owner if opens else -1, opens, 0])
        elif token in ("}", "]"):
            owner, listed, _ = stack.pop() if stack else (-1, False, 0)
            if token == "}" and owner >= 0:
                node = nodes[owner]
                node.pieces.append(text[node.since : m.end()])
                if stack:
                    nodes[stack[-1][0]].since = m.end()
        else:
            last = token
    for node in reversed(nodes):
        if node.parent >= 0:
            up = nodes[node.parent]
            up.below += 1 + node.below
            up.height = max(up.height, 1 + node.height)
    found = ("depth", "pos", "list_index", "below", "height")
    return [{f: getattr(n, f) for f in found} | {"parent": n.parent if n.parent >= 0 else None, "text": "".join(n.pieces)} for n in nodes]


def object_elements(text: str, key: str) -> Iterator[dict]:
    """The objects listed under ``key`` in a JSON object, as they are written, with their places in the list."""
    depth, name, last, place, since, listed = 0, "", "", 0, None, False
    for m in TOKEN.finditer(text):
        token = m[0]
        if token in ("{", "["):
            if depth == 1:
                listed, place = token == "[" and _names(name, key), 0
            elif depth == 2 and listed and token == "{":
                since = m.start()
            depth += 1
        elif token in ("}", "]"):
            depth -= 1
            if depth == 2 and since is not None:
                yield {"list_index": place, "text": text[since : m.end()]}
                since = None
        elif token == "," and depth == 2:
            place += 1
        elif token == ":" and depth == 1:
            name = last
        elif depth == 1:
            last = token


def member_text(text: str, key: str) -> str | None:
    """The value of ``key`` in a JSON object, as it is written; null if there is none. The last one counts."""
    depth, last, since, found = 0, "", None, None
    for m in TOKEN.finditer(text):
        token = m[0]
        if token in ("{", "["):
            depth += 1
        elif token == ":" and depth == 1:
            since = m.end() if _names(last, key) else None
        elif token in ("}", "]", ","):
            if depth == 1 and since is not None:
                found, since = text[since : m.start()].strip(), None
            depth -= token != ","
        elif depth == 1:
            last = token
    return found


def blanked(text: str, marks: list[bool], members: frozenset[str], key: str = "replies", single: bool = False) -> str:
    """``text`` with the values of ``members`` set to null in every marked object; all else stays as it is written.

    ``marks`` has one entry for each object of the tree, in the order of ``tree_pieces``. With ``single``, the tree is
    an object and the one that it holds under ``key``. Should a member be there twice, both values go.
    """
    pieces, since, found = [], 0, 0
    # one frame for each open bracket: belongs to the tree, is the list under ``key``, marked, and where a value to blank began
    stack: list[list] = []
    name = last = ""
    for m in TOKEN.finditer(text):
        token = m[0]
        if token == ":":
            name = last
            if stack and stack[-1][2]:
                plain = json.loads(name, strict=False)
                stack[-1][3] = m.end() if plain in members else None
        elif token in ("{", "["):
            in_tree, listed = stack[-1][:2] if stack else (False, True)
            named = in_tree and not listed and _names(name, key)
            if token == "{" and (listed or (single and named)):
                stack.append([True, False, found < len(marks) and marks[found], None])
                found += 1
            else:
                opens = token == "[" and named and not single
                stack.append([opens, opens, False, None])
        elif token in ("}", "]", ","):
            if stack and stack[-1][3] is not None:
                pieces += [text[since : stack[-1][3]], "null"]
                since, stack[-1][3] = m.start(), None
            if token != "," and stack:
                stack.pop()
        else:
            last = token
    return "".join([*pieces, text[since:]])


def _each(read, texts: pa.Array, kind: pa.DataType) -> pa.Array:
    return pa.array([None if t is None else read(t) for t in texts.to_pylist()], kind)


_INT = pa.int32()
_NODE_FIELDS = [("depth", _INT), ("pos", _INT), ("parent", _INT), ("list_index", _INT), ("below", _INT), ("height", _INT), ("text", pa.string())]
_NODE_LIST = pa.list_(pa.struct(_NODE_FIELDS))
_ELEMENT_LIST = pa.list_(pa.struct([("list_index", _INT), ("text", pa.string())]))


def read_tree(text: Column, key: str = "replies") -> Column:
    """``tree_pieces`` of a column; null for null."""

    @F.arrow_udf(NODES)
    def nodes(texts: pa.Array) -> pa.Array:
        return _each(lambda t: tree_pieces(t, key), texts, _NODE_LIST)

    return nodes(text)


def read_elements(text: Column, key: str) -> Column:
    """``object_elements`` of a column; null for null."""

    @F.arrow_udf(ELEMENTS)
    def elements(texts: pa.Array) -> pa.Array:
        return _each(lambda t: list(object_elements(t, key)), texts, _ELEMENT_LIST)

    return elements(text)


def read_member(text: Column, key: str) -> Column:
    """``member_text`` of a column; null for null."""

    @F.arrow_udf("string")
    def member(texts: pa.Array) -> pa.Array:
        return _each(lambda t: member_text(t, key), texts, pa.string())

    return member(text)


def blank_members(text: Column, marks: Column, members: list[str], key: str = "replies", single: bool = False) -> Column:
    """``blanked`` of a column; null where ``marks`` is null."""
    names = frozenset(members)

    @F.arrow_udf("string")
    def blank(texts: pa.Array, marked: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), marked.to_pylist())
        return pa.array([None if t is None or chosen is None else blanked(t, chosen, names, key, single) for t, chosen in pairs], pa.string())

    return blank(text, marks)
