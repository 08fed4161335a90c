"""The school platform's tables: records of several kinds, split into schools, people, cards, sales and posts.

Rows are lazy selections, so a report scans only the kinds and columns that it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.sources.tables import Tables


class SchoolTables(Tables):
    """``SchoolTables(spark, root).classes`` and so on, besides the plain tables of the folder."""

    def _kind(self, table: str, kind: str, *columns: str | Column) -> DataFrame:
        return self.table(table).where(F.col("record_kind") == kind).select(*columns)

    @property
    def classes(self) -> DataFrame:
        return self._kind("class_records", "class", "class_id", "school_id", "class_name", "status", "created_at")

    @property
    def teachers(self) -> DataFrame:
        return self._kind("class_records", "teacher", "class_id", "school_id", "user_id", "created_at")

    @property
    def students(self) -> DataFrame:
        return self._kind("class_records", "student", "class_id", "school_id", "student_id", "created_at")

    @property
    def parents(self) -> DataFrame:
        return self._kind("class_records", "parent", "student_id", "user_id", "created_at")

    @property
    def payments(self) -> DataFrame:
        amounts = [
            (F.col(cents) / 100).cast("decimal(18,2)").alias(name)
            for cents, name in (("money_cents", "cash"), ("coupon_cents", "coupon"))
        ]
        return self._kind("service_records", "payment", "school_id", "product_code", *amounts, "record_time")

    @property
    def cards(self) -> DataFrame:
        return self._kind("service_records", "card", "school_id", "card_id", "record_time")

    @property
    def face_cards(self) -> DataFrame:
        return self._kind("service_records", "face_card", "school_id", "card_id", "record_time")

    @property
    def card_swipes(self) -> DataFrame:
        return self._kind("service_records", "card_swipe", "school_id", "swipe_type", "record_time")

    @property
    def face_swipes(self) -> DataFrame:
        return self._kind("service_records", "face_swipe", "student_id", "card_id", "record_time")

    @property
    def questions(self) -> DataFrame:
        return self.posts.where(F.col("post_kind") == "question")

    @property
    def answers(self) -> DataFrame:
        return self.posts.where(F.col("post_kind") == "answer")
