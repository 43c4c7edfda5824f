"""Properties of flattening and partition independence, with generated inputs."""
from hypothesis import strategies as st
from pyspark.sql import types as T
from crease.plans import matches
from crease.sources import documents

SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("a", T.ArrayType(T.IntegerType())),
        T.StructField("s", T.StructType([
            T.StructField("x", T.IntegerType()),
            T.StructField("b", T.ArrayType(T.StructType([
                T.StructField("y", T.IntegerType()),
                T.StructField("c", T.ArrayType(T.StringType())),
            ]))),
        ])),
    ]
)

small_ints = st.one_of(st.none(), st.integers(-3, 3))
inner = st.one_of(st.none(), st.tuples(small_ints, st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from("pq")), max_size=3))))
rows = st.lists(
    st.tuples(
        st.integers(0, 1000),
        st.one_of(st.none(), st.lists(small_ints, max_size=3)),
        st.one_of(st.none(), st.tuples(small_ints, st.one_of(st.none(), st.lists(inner, max_size=3)))),
    ),
    min_size=1,
    max_size=6,
)


def test_results_do_not_depend_on_input_partitioning(spark, odd):
    files = spark.read.parquet(f"{odd}/match_files.parquet")
    cols = ["match_id", "season", "team_a", "team_b", "umpire_1", "umpire_2", "venue"]
    a = matches.match_header(matches.current_documents(documents.bronze_documents(files))).select(*cols)
    b = matches.match_header(matches.current_documents(documents.bronze_documents(files.repartition(7)))).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
