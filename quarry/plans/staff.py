"""Jobs over the employee table ``staff`` and the ``name, age`` text lines ``person_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.aggregates import (GEOMETRIC_MEAN, Aggregate, aggregate_by, partial_average_sql,
                                         register_average_salary)
from quarry.functions.aggregates import average_salary as average_of
from quarry.functions.people import parse_people, parse_with_names, with_person_columns
from quarry.operators import relational as ops
from quarry.operators.cells import wide_to_cells
from quarry.session import run_dir
from quarry.sources import files
from quarry.sources.tables import read_table

STAFF_COLUMNS = ["username", "employee_name", "dept", "salary", "age", "favorite_color", "favorite_numbers"]


def _staff(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "staff", cols)


def staff_parquet_copy(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Keep name and favorite color and write them as Parquet; returns the files read back."""
    out = f"{run_dir(spark, 'staff_parquet_copy')}/users"
    picked = _staff(spark, data_dir, ["employee_name", "favorite_color"]).select(
        F.col("employee_name").alias("name"), "favorite_color")
    files.write_parquet(picked, out, mode)
    return spark.read.parquet(out)


def staff_json_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append name and age as JSON lines (nulls left out); returns the lines read back."""
    out = f"{run_dir(spark, 'staff_json_append')}/people"
    files.append_json_lines(_staff(spark, data_dir, ["employee_name", "age"])
                            .select(F.col("employee_name").alias("name"), "age"), out)
    return files.read_json_lines(spark, out, "name STRING, age INT")


def staff_orc_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append name and age as ORC with a bloom filter on age; returns the files read back."""
    out = f"{run_dir(spark, 'staff_orc_write')}/people"
    files.append_orc(_staff(spark, data_dir, ["employee_name", "age"])
                     .select(F.col("employee_name").alias("name"), "age"), out,
                     bloom_columns=["age"], dictionary_threshold=1.0)
    return spark.read.orc(out)


def staff_bucketed_table(spark: SparkSession, data_dir: str, table: str = "staff_bucketed") -> DataFrame:
    """Save staff as a catalog table partitioned by color and bucketed by name; read it by name."""
    path = f"{run_dir(spark, 'staff_bucketed_table')}/table"
    files.save_bucketed_table(_staff(spark, data_dir), table, "favorite_color", "employee_name", 42, path)
    return spark.table(table).select(*STAFF_COLUMNS)


def staff_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and nullability of staff."""
    return ops.describe_schema(spark, _staff(spark, data_dir))


def staff_shared_view(spark: SparkSession, data_dir: str,
                      query: str = "SELECT employee_name, age FROM global_temp.staff WHERE age > 21",
                      replace: bool = True) -> DataFrame:
    """Register staff as a global view and run ``query`` from a second session.

    Without ``replace`` registering a name that is taken fails.
    """
    staff = _staff(spark, data_dir)
    if replace:
        staff.createOrReplaceGlobalTempView("staff")
    else:
        staff.createGlobalTempView("staff")
    return spark.newSession().sql(query)


def staff_rows_to_map(spark: SparkSession, data_dir: str,
                      columns: list[str] | None = None) -> DataFrame:
    """username and a name-to-text map of the chosen columns."""
    columns = columns or ["employee_name", "age"]
    staff = _staff(spark, data_dir, ["username", *columns])
    return staff.select("username", ops.rows_to_map(staff, columns).alias("values"))


def staff_name_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """username and 'Name: <employee_name>'."""
    return _staff(spark, data_dir, ["username", "employee_name"]).select(
        "username", ops.label("Name: ", "employee_name").alias("label"))


def staff_typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff bound to the record (name STRING from employee_name, salary BIGINT)."""
    return ops.bind_record(_staff(spark, data_dir), [("name", "employee_name", "string"),
                                                     ("salary", "salary", "bigint")])


def staff_limit_rows(spark: SparkSession, data_dir: str, n: int = 10,
                     order: list[str] | None = None) -> DataFrame:
    """First ``n`` staff rows (any ``n`` unless an order is given)."""
    return ops.limit_rows(_staff(spark, data_dir), n, order)


def staff_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff per age, null ages as one group."""
    return ops.group_count(_staff(spark, data_dir, ["age"]), "age")


def staff_people_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """username, name, age + 1 and whether older than 21 (null when the age is)."""
    staff = _staff(spark, data_dir, ["username", "employee_name", "age"])
    return staff.select("username", F.col("employee_name").alias("name"),
                        (F.col("age") + 1).alias("age_next"), (F.col("age") > 21).alias("over_21"))


STAFF_FAMILIES = {"employee_name": "person", "age": "person", "favorite_color": "person", "favorite_numbers": "person",
                  "dept": "job", "salary": "job"}


def staff_wide_load(spark: SparkSession, data_dir: str, families: dict[str, str] | None = None) -> DataFrame:
    """Load staff into a wide-column table, one cell per filled column; returns its cells.

    ``families`` maps columns to column families.
    """
    out = f"{run_dir(spark, 'staff_wide_load')}/cells"
    files.write_parquet(wide_to_cells(_staff(spark, data_dir), "username", families or STAFF_FAMILIES), out)
    return spark.read.parquet(out)


def average_salary_sql(spark: SparkSession, data_dir: str, group_by: str | None = None) -> DataFrame:
    """Mean salary through the SQL function ``averageSalary`` registered for this session.

    The query hands the function per-slice partial sums and counts that Spark computes
    natively before the shuffle, so no task ever receives the whole table.
    """
    register_average_salary(spark)
    _staff(spark, data_dir).createOrReplaceTempView("staff")
    return spark.sql(partial_average_sql("staff", "salary", group_by=group_by))


def average_salary_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary as a native aggregate with sum and count buffers."""
    records = ops.bind_record(_staff(spark, data_dir), [("name", "employee_name", "string"),
                                                        ("salary", "salary", "bigint")])
    return records.agg(average_of("salary").alias("average_salary"))


def dept_typical_pay(spark: SparkSession, data_dir: str, typical: Aggregate = GEOMETRIC_MEAN) -> DataFrame:
    """Staff, paid staff and typical salary of each department; ``typical`` may be any aggregate of salaries.

    Names that differ in case or outer spaces are one department, as are missing names.
    """
    staff = _staff(spark, data_dir, ["dept", "salary"]).withColumn("dept", F.lower(F.trim("dept")))
    counts = staff.groupBy("dept").agg(F.count("*").alias("staff"), F.count_if(F.col("salary") > 0).alias("paid"))
    pay = aggregate_by(staff, ["dept"], ["salary"], typical, "typical_salary").withColumnRenamed("dept", "_dept")
    return (counts.join(pay, F.col("dept").eqNullSafe(F.col("_dept")))
            .select("dept", "staff", "paid", "typical_salary"))


def person_text_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed persons from 'name, age' lines; bad lines go to the quarantine side."""
    out = f"{run_dir(spark, 'person_text_typed')}/people"
    decoded = with_person_columns(read_table(spark, data_dir, "person_lines", ["line_id", "line"]))
    files.write_split_by_validity(decoded, out, ["line_id", "line", "name", "age"])
    schema = decoded.select("line_id", "line", "name", "age").schema
    return files.read_split(spark, out, schema).select("line_id", "name", "age")


def person_text_schema(spark: SparkSession, data_dir: str, names: str = "name,age") -> DataFrame:
    """Lines split under run-time column names, every field a trimmed string."""
    lines = read_table(spark, data_dir, "person_lines", ["line_id", "line"])
    return parse_with_names(lines, [n.strip() for n in names.split(",")])


def teen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Name: <name>' of persons aged 13 to 19."""
    people = parse_people(read_table(spark, data_dir, "person_lines", ["line_id", "line"]))
    return people.where(F.col("age").between(13, 19)).select("line_id", ops.label("Name: ", "name").alias("label"))


def records_report(spark: SparkSession, records: DataFrame, folder: str, max_key: int = 10) -> DataFrame:
    """Write key-value records as Parquet, read them back, count them and keep ``key <= max_key``.

    Returns ``key, value, total`` where ``total`` is the row count of the whole table.
    """
    files.write_parquet(records, folder)
    back = spark.read.parquet(folder)
    total = back.count()
    return back.where(F.col("key") <= max_key).select("key", "value", F.lit(total).cast("long").alias("total"))
