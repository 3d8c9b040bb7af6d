"""A factor model: one vector per user and per book, whose dot product predicts a rating."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.vectors import dot
from shelfspark.operators.block_scoring import join_in_blocks
from shelfspark.operators.joins import fits_broadcast, lookup
from shelfspark.sources.outputs import VersionedFolder
from shelfspark.sources.tables import read_table, table_path


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for `users` (`user_id`, `features`) and `books` (`book_id`, `features`)."""

    users: DataFrame
    books: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Read `user_vectors` and `book_vectors` from a data folder or a model version."""
        users = read_table(spark, folder, "user_vectors")
        return cls(users, read_table(spark, folder, "book_vectors"))

    @classmethod
    def load(cls, store: VersionedFolder) -> FactorModel:
        """Load the latest version written by `save`."""
        return cls.read(store.spark, store.latest_path())

    def save(
        self,
        store: VersionedFolder,
        *,
        label: str = "",
        settings: DataFrame | None = None,
    ) -> FactorModel:
        """Write both tables atomically as a new version and return the reloaded model."""
        with store.new_version(label=label) as folder:
            tables = {
                "user_vectors": self.users.select("user_id", "features"),
                "book_vectors": self.books.select("book_id", "features"),
                "settings": settings,
            }
            for name, table in tables.items():
                if table is not None:
                    table.write.parquet(table_path(folder, name))
        return self.read(store.spark, folder)

    def with_vectors(
        self, pairs: DataFrame, how: str = "inner", *, cheap_rows: bool = False
    ) -> DataFrame:
        """Add `user_features` and `book_features` to user-book pairs.

        Set `cheap_rows` when the pairs come straight from files, so that they are rescanned
        instead of materialised.
        """
        users = self.users.select("user_id", "features")
        books = self.books.select("book_id", "features")
        return join_vectors(pairs, users, books, how, cheap_rows=cheap_rows)

    def predict(
        self, pairs: DataFrame, *, keep_unknown: bool = False, cheap_rows: bool = False
    ) -> DataFrame:
        """Add the unclamped `prediction`.

        Rows with an unknown id are dropped, or get a null prediction if `keep_unknown` is set.
        """
        how = "left" if keep_unknown else "inner"
        joined = self.with_vectors(pairs, how, cheap_rows=cheap_rows)
        prediction = dot("user_features", "book_features").alias("prediction")
        return joined.select(*pairs.columns, prediction)

    def stacked(self) -> DataFrame:
        """Union the user and book factors as `side`, `id` and the remaining columns."""

        def label_side(side: str, df: DataFrame) -> DataFrame:
            other_columns = [column for column in df.columns if column != f"{side}_id"]
            return df.selectExpr(
                f"'{side}' AS side", f"{side}_id AS id", *other_columns
            )

        return label_side("user", self.users).unionByName(
            label_side("book", self.books)
        )


def join_vectors(
    pairs: DataFrame,
    users: DataFrame,
    books: DataFrame,
    how: str = "inner",
    *,
    cheap_rows: bool = False,
) -> DataFrame:
    """Join both vector tables, renaming `features` to `user_features` and `book_features`."""
    user_vectors = users.withColumnRenamed("features", "user_features")
    book_vectors = books.withColumnRenamed("features", "book_features")
    sides = [(book_vectors, "book_id"), (user_vectors, "user_id")]
    for (vectors, key), other_side in zip(sides, reversed(sides)):
        if fits_broadcast(vectors):
            return lookup(pairs, *other_side, how).join(F.broadcast(vectors), key, how)
    (rank,) = books.select(F.array_size("features")).dropna().first() or (0,)
    return join_in_blocks(
        pairs, user_vectors, book_vectors, rank, how, cheap_rows=cheap_rows
    )


def load_serving_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> FactorModel:
    """Load the latest model from `model_dir` if given, otherwise the model in `data_dir`."""
    return FactorModel.read(spark, _resolve_model_path(spark, data_dir, model_dir))


def load_book_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    """Load the serving model's book vectors; its user vectors need not exist."""
    return read_table(
        spark, _resolve_model_path(spark, data_dir, model_dir), "book_vectors"
    )


def load_user_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    """Load the serving model's user vectors; its book vectors need not exist."""
    return read_table(
        spark, _resolve_model_path(spark, data_dir, model_dir), "user_vectors"
    )


def _resolve_model_path(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> str:
    return VersionedFolder(spark, model_dir).latest_path() if model_dir else data_dir
