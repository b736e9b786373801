"""The filter audit against filters applied one by one in every order."""

from itertools import permutations

from pyspark.sql import functions as F

from sendlens.llm.filter_audit import audit_filters, audit_orders, failure_histogram

PLAIN = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", PLAIN, PLAIN, PLAIN + " $", "A B C " * 30, "ONLY CAPITALS " + PLAIN, "same " * 70, PLAIN, "short", "x y " * 55, ""]


def brute_force(rows, labels):
    """``rows``: doc_id, text, source."""
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)

    def fails(i, text):
        text = text or ""
        found = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        return {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                "E": first[text] < i}

    out, removed_by = {}, {}
    failing = {i: fails(i, t) for i, t, _ in rows}
    for part in {s or "" for *_, s in rows}:
        ids = [i for i, _, s in rows if (s or "") == part]
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failing[i][f]]
                left = [i for i in left if not failing[i][f]]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
                all_failing = [i for i in ids if failing[i][f]]
                earlier = [i for i in all_failing if any(failing[i][g] for g in order[:step - 1])]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(earlier), sum(sum(failing[i].values()) == 1 for i in all_failing),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_step_of_every_order_equals_filtering_one_by_one(spark):
    rows = [(i, t, [None, "", "web", "book"][i % 4]) for i, t in enumerate(TEXTS)]
    labels = {2: (1, 0), 3: (1, 1), 4: (0, 1), 5: (None, 1), 99: (1, 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("failed", F.lit("clash"))
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r[:3]): tuple(r[3:]) for r in audit_orders(failure_histogram(docs, marks), "ABCDE").collect()}
    assert found == brute_force(rows, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failure_histogram(docs, marks), "ABCDE").count() == 0


def test_report_has_every_source_order_and_step(spark, small):
    found = audit_filters(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert found.count() == docs.select(F.coalesce("source", F.lit(""))).distinct().count() * 120 * 5
    lost = found.where("step = 5").groupBy("filter_order").agg(F.sum("kept").alias("kept")).select("kept").distinct().collect()
    assert len(lost) == 1
