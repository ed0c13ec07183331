"""Reply trees: flattening nested ``replies`` lists into one row per comment occurrence.

Spark has no recursive type, so ``replies`` is read as an array of JSON texts and the
tree is walked level by level inside one higher-order ``aggregate`` over each raw row.
The walk needs no shuffle and no job per level: every row iterates ``max_depth`` times, or else as
often as its own text could nest (one level per ``[`` it contains), and stops doing work once its
frontier is empty. Each node is parsed exactly once.

Down to a depth limit, the levels are read as typed fields in one parse instead, which skips all that
lies deeper. A tree that does not fit these types, as a reply may be anything, is walked as above.

Texts that may nest too deep for the walk (see ``functions.deepjson``) are always read as typed fields.
Without a limit, a reader that does not recurse cuts such a tree into its comments first.

Every output occurrence carries:

* ``depth`` (0 for the raw row's comment), ``pos`` (its position within its level),
* ``parent_pos`` / ``parent_id`` (the holding comment's position and id; null at depth 0),
* ``list_index`` (0-based index in the parent's ``replies`` list), and
* the parsed comment fields, without ``replies``,
* optionally chosen fields of its parent (``parent_<field>``) and its own JSON text, in which
  what ``replies`` lists may be left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.functions.deepjson import is_deep, open_brackets, read_tree
from threadloom.functions.jsontext import MISFIT, json_valid, let, parse_fitting, parse_json
from threadloom.operators.payloads import comment_struct

TYPED_LEVELS = 16  # the most levels that are read as typed fields


def _level_entry(depth, pos, parent_pos, parent_id, root_id, list_index, node, up, text) -> Column:
    return F.struct(
        depth.cast("int").alias("depth"),
        pos.cast("int").alias("pos"),
        parent_pos.cast("int").alias("parent_pos"),
        parent_id.cast("string").alias("parent_id"),
        root_id.cast("string").alias("root_id"),
        list_index.cast("int").alias("list_index"),
        node.alias("n"),
        up.alias("up"),
        text.alias("t"),
    )


def _parent_info(schema: T.StructType, parent_fields: list[str], node: Column | None) -> Column:
    """Struct of the chosen parent fields; all null for a root."""
    if not parent_fields:
        return F.lit(None).cast("struct<none:int>")
    types = {f.name: f.dataType for f in schema.fields}
    if node is None:
        return F.struct(*[F.lit(None).cast(types[f]).alias(f) for f in parent_fields])
    return F.struct(*[node[f].alias(f) for f in parent_fields])


def _output(entry: Column, count_replies: bool) -> Column:
    node = entry["n"]
    if count_replies:
        replies = node["replies"]
        node = node.withField("reply_count", F.when(replies.isNull(), F.lit(0)).otherwise(F.size(replies)).cast("int"))
    return entry.withField("n", node.dropFields("replies"))


def _root(parsed: Column, up: Column, text: Column) -> Column:
    return let(parsed, lambda node: _level_entry(F.lit(0), F.lit(0), F.lit(None), F.lit(None), node["id"], F.lit(None), node, up, text))


def _typed_nodes(json_text: Column, schema: T.StructType, max_depth: int, count_replies: bool, parent_fields: list[str]) -> Column:
    """Levels 0 to ``max_depth`` through a schema that nests as deep; what lies deeper is never copied.

    Trees with a value of another type are walked level by level, unless they are too deep for that.
    """
    own = [f for f in schema.fields if f.name != "replies"]
    kind = T.StructType([T.StructField("counted", T.IntegerType())])
    for _ in range(max_depth + 1):
        kind = T.StructType([*own, T.StructField("replies", T.ArrayType(kind))])
    no_text = F.lit(None).cast("string")

    def from_level(level: Column, depth: int) -> Column:
        shown = F.transform(level, lambda e: _output(e, count_replies))
        if depth == max_depth:
            return shown
        children = F.flatten(
            F.transform(
                F.filter(level, lambda p: p["n"]["replies"].isNotNull()),
                lambda p: F.transform(
                    p["n"]["replies"],
                    lambda r, k: _level_entry(
                        p["depth"] + 1, F.lit(0), p["pos"], p["n"]["id"], p["root_id"], k, r, _parent_info(schema, parent_fields, p["n"]), no_text
                    ),
                ),
            )
        )
        numbered = F.transform(children, lambda c, q: c.withField("pos", q))
        return F.concat(shown, let(numbered, lambda below: from_level(below, depth + 1)))

    def nodes(read: Column) -> Column:
        root = _root(read.dropFields(MISFIT), _parent_info(schema, parent_fields, None), no_text)
        typed = let(F.array(root), lambda level: from_level(level, 0))
        too_deep = is_deep(json_text) & json_valid(json_text)
        walked = _folded_nodes(json_text, schema, max_depth, count_replies, parent_fields)
        return F.when(read[MISFIT].isNull() | too_deep, typed).otherwise(walked)

    return let(parse_fitting(json_text, kind), nodes)


def _read_nodes(json_text: Column, schema: T.StructType, max_depth: int | None, count_replies: bool, parent_fields: list[str], keep_text: bool) -> Column:
    """All levels, from the comments' own texts as a reader that does not recurse cuts them out."""
    parsed = F.transform(read_tree(json_text), lambda p: F.struct(p.alias("p"), parse_json(p["text"], schema).alias("n")))

    def entries(every: Column) -> Column:
        def entry(e: Column) -> Column:
            at, up = e["p"], F.get(every, e["p"]["parent"])
            info = F.when(at["parent"].isNotNull(), _parent_info(schema, parent_fields, up["n"])).otherwise(_parent_info(schema, parent_fields, None))
            text = at["text"] if keep_text else F.lit(None).cast("string")
            index = F.when(at["parent"].isNotNull(), at["list_index"])
            return _output(_level_entry(at["depth"], at["pos"], up["p"]["pos"], up["n"]["id"], F.get(every, F.lit(0))["n"]["id"], index, e["n"], info, text), count_replies)

        kept = every if max_depth is None else F.filter(every, lambda e: e["p"]["depth"] <= max_depth)
        return F.transform(kept, entry)

    return let(parsed, entries)


def tree_nodes(
    json_text: Column,
    schema: T.StructType,
    max_depth: int | None = None,
    count_replies: bool = False,
    parent_fields: list[str] | None = None,
    keep_text: bool = False,
) -> Column:
    """Array of all comment occurrences of one tree, parents before their replies.

    ``schema`` must contain ``id`` and ``replies ARRAY<STRING>``. ``max_depth=None`` means
    no limit; ``0`` keeps only the root. Trees may nest to any depth. With ``keep_text``, all trees go through the
    reader, whose texts are short: Spark's would hold all that lies below them, on every level.
    """
    parent_fields = parent_fields or []
    if max_depth is not None and max_depth <= TYPED_LEVELS and not keep_text:
        return _typed_nodes(json_text, schema, max_depth, count_replies, parent_fields)
    deep = json_valid(json_text) if keep_text else is_deep(json_text) & json_valid(json_text)
    whole = _read_nodes(F.when(deep, json_text), schema, max_depth, count_replies, parent_fields, keep_text)
    return F.when(deep, whole).otherwise(_folded_nodes(json_text, schema, max_depth, count_replies, parent_fields))


def _folded_nodes(json_text: Column, schema: T.StructType, max_depth: int | None, count_replies: bool, parent_fields: list[str]) -> Column:
    """All levels in turn, each parsed from the texts that the level above lists."""

    def parse(text: Column) -> Column:
        return parse_json(text, schema)

    no_text = F.lit(None).cast("string")
    root = _root(parse(json_text), _parent_info(schema, parent_fields, None), no_text)
    if max_depth == 0:
        return F.array(_output(root, count_replies))

    if max_depth is None:
        # One level per '[' in the text bounds the depth: each level of nesting needs one.
        steps = let(open_brackets(json_text), lambda n: F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")))
    else:
        steps = F.sequence(F.lit(1), F.lit(int(max_depth)))

    def reached(level: Column, levels: Callable[[Column], Column]) -> Column:
        """A level as the next frontier and among ``levels``: bound once, as each use of it would parse its texts again."""

        def both(nodes: Column) -> Column:
            shown = F.transform(nodes, lambda c: _output(c, count_replies))
            return F.struct(nodes.alias("frontier"), levels(F.array(shown)).alias("levels"))

        return let(level, both)

    init = reached(F.array(root), lambda first: first)

    def step(acc: Column, _i: Column) -> Column:
        children = F.flatten(
            F.transform(
                acc["frontier"],
                lambda p: F.transform(
                    F.coalesce(p["n"]["replies"], F.array().cast("array<string>")),
                    lambda r, k: _level_entry(
                        p["depth"] + 1,
                        F.lit(0),
                        p["pos"],
                        p["n"]["id"],
                        p["root_id"],
                        k,
                        parse(r),
                        _parent_info(schema, parent_fields, p["n"]),
                        no_text,
                    ),
                ),
            )
        )
        numbered = F.transform(children, lambda c, q: c.withField("pos", q))
        advanced = reached(numbered, lambda level: F.concat(acc["levels"], level))
        return F.when(F.size(acc["frontier"]) == 0, acc).otherwise(advanced)

    folded = F.aggregate(steps, init, step)
    return F.flatten(folded["levels"])


def flatten_trees(
    raw: DataFrame,
    json_col: str = "raw_data",
    carry: list[str] | None = None,
    max_depth: int | None = 5,
    fields: list[str] | None = None,
    entities_as_json: bool = False,
    count_replies: bool = False,
    parent_fields: list[str] | None = None,
    keep_text: bool = False,
) -> DataFrame:
    """One row per comment occurrence of every tree in ``raw``.

    Columns: the ``carry`` columns of the raw row (e.g. ``fetch_at``), ``depth``, ``pos``,
    ``parent_pos``, ``parent_id``, ``root_id``, ``list_index`` and the parsed
    comment fields. Replies inherit only the carried columns; in particular a reply without
    ``post_id`` has a null ``post_id``.
    """
    carry = carry if carry is not None else ["fetch_at"]
    schema = comment_struct(entities_as_json=entities_as_json, fields=fields)
    nodes = tree_nodes(F.col(json_col), schema, max_depth, count_replies, parent_fields, keep_text)
    exploded = raw.select(*carry, F.explode(nodes).alias("o"))
    node_fields = [f.name for f in schema.fields if f.name != "replies"]
    if count_replies:
        node_fields.append("reply_count")
    meta = ["depth", "pos", "parent_pos", "parent_id", "root_id", "list_index"]
    extra = [F.col(f"o.up.{f}").alias(f"parent_{f}") for f in (parent_fields or [])]
    if keep_text:
        extra.append(F.col("o.t").alias("node_json"))
    return exploded.select(
        *carry,
        *[F.col(f"o.{m}").alias(m) for m in meta],
        *[F.col(f"o.n.{name}").alias(name) for name in node_fields],
        *extra,
    )
