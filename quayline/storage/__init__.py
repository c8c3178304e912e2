"""Table storage backed by Parquet directories on any file system that Spark can access.

Spark cannot merge into plain Parquet, and an interrupted overwrite loses the table. Each change is therefore
written to a new directory, then committed in a small manifest listing the table's directories and files. This
package never overwrites or deletes a file, so a job that fails at any point leaves the previous version readable.
"""
