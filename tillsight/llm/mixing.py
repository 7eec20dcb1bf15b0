"""A training mixture of sources: temperature weights, realised as passes over permuted blocks of documents.

A source's weight is its token share raised to an exponent between 0 (all sources alike) and 1 (shares as they
are).  The exponent is found by bisection: the flattest mixture that neither exceeds a target entropy nor
repeats any source more often than allowed.  Each source then gets its part of the token budget: whole passes
first, and for the rest the leading blocks of a fixed random permutation of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.groups import written

#: Documents in one block of a source's permutation, on average.
BLOCK_DOCUMENTS = 5_000


#: Letters of scripts in which a letter is about a token.
_SINGLE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}"
#: What a tokenizer makes about one token of: such a letter, up to eight other letters, three digits or three signs.
PIECE = rf"[{_SINGLE}]|[\p{{L}}\p{{M}}&&[^{_SINGLE}]]{{1,8}}|\p{{N}}{{1,3}}|[^\s\p{{L}}\p{{M}}\p{{N}}]{{1,3}}"


def pieces(text: Column) -> Column:
    """Pieces of a text, the measure of its tokens where no exact count is at hand; needs no spaces between words."""
    return F.coalesce(F.regexp_count(text, F.lit(PIECE)), F.lit(0)).cast("long")


def source_weights(sources: DataFrame, entropy: float, repeats: float, budget: int | None) -> DataFrame:
    """(source, tokens, documents, exponent, weight, passes) for sources given with tokens and documents.

    ``entropy`` is the target as a share of the largest possible entropy, ``budget`` the tokens to draw (as many as
    there are by default) and passes how often the source is read to fill its part.  All sources fit in one row:
    they are the named collections of a corpus, not its documents.
    """
    listed = sources.where("tokens > 0").agg(F.collect_list(F.struct("source", "tokens", "documents")).alias("rows"), F.sum("tokens").cast("double").alias("total"))
    shares = listed.withColumns({"budget": F.coalesce(F.lit(budget).cast("double"), "total"), "logs": F.expr("transform(rows, r -> ln(r.tokens / total))")})
    middle = "((s.low + s.high) / 2)"
    mass = f"aggregate(logs, 0D, (sum, x) -> sum + exp({middle} * x))"
    spread = f"(ln({mass}) - aggregate(logs, 0D, (sum, x) -> sum + {middle} * x * exp({middle} * x)) / {mass})"
    most = f"(array_max(transform(logs, x -> exp(({middle} - 1) * x))) / {mass} * budget / total)"
    too_flat = f"{spread} > {float(entropy)}D * ln(size(logs)) + 1e-12D or {most} > {float(repeats)}D"
    exponent = F.expr(f"""
        aggregate(sequence(1, 50), named_struct('low', 0D, 'high', 1D),
            (s, i) -> if({too_flat}, named_struct('low', {middle}, 'high', s.high), named_struct('low', s.low, 'high', {middle})),
            s -> s.high)""")
    found = shares.withColumn("exponent", exponent).withColumn("mass", F.expr("aggregate(logs, 0D, (sum, x) -> sum + exp(exponent * x))"))
    rows = found.select("exponent", "mass", "total", "budget", F.explode("rows").alias("row")).select("row.*", "exponent", "mass", "total", "budget")
    weight = F.exp(F.col("exponent") * F.ln(F.col("tokens") / F.col("total"))) / F.col("mass")
    return rows.select("source", "tokens", "documents", "exponent", weight.alias("weight"), F.round(weight * F.col("budget") / F.col("tokens"), 9).alias("passes"))


def mix_sources(docs: DataFrame, entropy: float = 0.95, repeats: float = 4.0, budget: int | None = None, tokens: Column | None = None, seed: int = 0, number: str | None = "pass") -> DataFrame:
    """The drawn documents: all columns of ``docs`` and, named ``number``, the pass that a row belongs to.

    A document is returned once for every pass that takes it.  Per source the drawn tokens fall short of its part
    of the budget by less than one document (documents with the same id are taken or left together).  A null
    source is a source of its own.  Documents without tokens carry no weight: they come along in every whole
    pass and, a source without any tokens, once.  A column that has the name ``number`` already, in any case, is
    replaced; without a ``number`` the columns are those of ``docs``.  ``tokens`` counts a document's tokens; by
    default its pieces do (``pieces``).
    """
    place = F.xxhash64(F.col("doc_id"), F.lit(seed))
    drawn = written(docs.select("source", place.alias("place"), (pieces(F.col("text")) if tokens is None else tokens).alias("tokens")), "mixture-sizes")
    totals = drawn.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    weights = written(source_weights(totals, entropy, repeats, budget), "mixture-weights")
    weights = weights.select(F.struct("source").alias("key"), F.floor("passes").alias("whole"), ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("rest"), F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"))

    # The rest of a source ends at one place of its permutation: within one block, at one document.
    known = drawn.select(F.struct("source").alias("key"), "place", "tokens").join(F.broadcast(weights), "key").withColumn("block", F.pmod("place", "blocks"))
    sizes = known.groupBy("key", "rest", "block").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy("key").orderBy("block")) - F.col("size")
    last = sizes.withColumn("before", before).where("before <= rest").groupBy("key").agg(F.max("block").alias("last_block"), F.max("before").alias("before"))
    ends = known.join(F.broadcast(last), "key").where("block = last_block")
    ends = ends.withColumn("reached", F.col("before") + F.sum("tokens").over(Window.partitionBy("key").orderBy("place"))).where("reached <= rest")
    cuts = last.join(ends.groupBy("key").agg(F.max("place").alias("last_place")), "key", "left").join(weights, "key")

    block, cut = F.pmod(place, F.col("_cut.blocks")), F.col("_cut")
    taken = (block < cut["last_block"]) | ((block == cut["last_block"]) & (place <= cut["last_place"]))
    count = F.when(cut.isNull(), 1).otherwise(cut["whole"] + F.coalesce(taken & (cut["rest"] > 0), F.lit(False)).cast("int")).cast("int")
    cuts = F.broadcast(cuts.select(F.struct("key.source", "whole", "rest", "blocks", "last_block", "last_place").alias("_cut")))
    joined = docs.join(cuts, docs["source"].eqNullSafe(F.col("_cut.source")), "left")
    # Longer than any other name, so that it clashes with none.
    name = number or "pass of " + "".join(docs.columns)
    kept = [docs[column] for column in docs.columns if column.lower() != name.lower()]
    drawn = joined.select(*kept, F.explode(F.when(count > 0, F.sequence(F.lit(1), count))).alias(name))
    return drawn if number else drawn.drop(name)
