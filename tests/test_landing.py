"""Landing folders read from real files: line numbers, names and the file stream.

The files written here are made up for the test.
"""
from millrace.sources.landing import folder_scan

HEADER = "corgname,breed,gender,weight,age"


def write(folder, name, lines, newline="\n"):
    (folder / name).write_bytes(newline.join(lines).encode("utf-8") + newline.encode())


def test_folder_scan_numbers_lines_per_file(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    write(land, "a b [1].csv", [HEADER, "Rex,PWC,M,15,2", "", "Bo,CWC,F,20,3"])
    write(land, "c_csv", [HEADER, "Cy,PWC,M,16,4"], newline="\r\n")
    big = [HEADER] + [f"N{i},PWC,M,20,5" for i in range(40000)]
    write(land, "big.csv", big)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")  # split the big file across tasks
    try:
        got = {(r.file_name, r.line_no): r.line for r in folder_scan(spark, str(land)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got[("a b [1].csv", 3)] == "" and got[("a b [1].csv", 4)] == "Bo,CWC,F,20,3"
    assert got[("c_csv", 2)] == "Cy,PWC,M,16,4\r"
    assert all(got[("big.csv", i + 1)] == line for i, line in enumerate(big))
    assert len([k for k in got if k[0] == "big.csv"]) == len(big)
