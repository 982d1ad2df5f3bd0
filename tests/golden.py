"""A small synthetic CSV export that covers the edge cases a load must handle."""

from orderloom.tables import ORDERS, PAYMENTS, REVIEWS

CSV_RECORDS = {
    # Duplicate with an earlier timestamp (o1), DST gap (o2), bad timestamps (o3), null tokens (o4).
    ORDERS: """\
o1,c1,delivered,2018-01-02 10:00:00,2018-01-02 11:00:00,2018-01-04,2018-01-09 15:00:00,2018-01-20
o2,c2,shipped,2017-10-15 00:30:00,2017-10-15 08:00:00,2017-10-17 09:00:00,,2017-11-01
o1,c0,canceled,2018-01-01 10:00:00,,,,2018-01-21
o3,c3,delivered,2018-02-27 08:00:00,2018-02-30 00:00:00,junk,2018-03-08 12:00:00,2018-03-15
o4,c4,canceled,2018-04-01 08:00:00,NULL,null,NaN,2018-04-20
o5,c1,delivered,2018-05-01 08:00:00,2018-05-01 09:00:00,2018-05-02,2018-05-06 18:00:00,2018-05-20
""",
    # Duplicate (o1), missing numbers, a missing sequence before an explicit 0 (o2), two orphans.
    PAYMENTS: """\
o1,1,card,3,100.50
o1,2,voucher,1,20.00
o1,2,debit,1,99.00
o1,3,voucher,,
o2,,card,2.0,1.005
o2,0,slip,1,7.00
o2,1,card,1,10.00
o3,1,slip,1,55.10
o4,1,debit,1,12.00
o9,1,card,1,5.00
,1,card,1,6.00
""",
    # Text edge cases (r1, r2, r5), an orphan that shadows a valid duplicate (r3), two missing IDs.
    REVIEWS: """\
r1,o1,5,Ótimo,"Chegou cedo, ""perfeito""
recomendo",2018-01-10 00:00:00,2018-01-11 09:00:00
r2,o2,,NA,"pasta c:\\",2017-10-30 17:45:00,
r1,o3,1,,,2018-03-09 00:00:00,2018-03-10 09:00:00
r3,o9,2,,,2018-03-09 00:00:00,
r3,o3,4,,,2018-03-09 00:00:00,
r4,o3,5,None,"",2018-03-10 00:00:00,junk
r5,o3,4,, bom ,2018-03-11 00:00:00,
r6,o4,1,,,2018-04-21 00:00:00,
r6,o8,3,,,2018-04-21 00:00:00,
,o7,3,,,2018-05-07 00:00:00,
,o5,3,,,2018-05-07 00:00:00,
r7,o5,2,,,2018-05-07 00:00:00,
""",
}


def write_export(folder, old="", new=""):
    """Write the three CSV files, replacing `old` with `new`, and return their paths by table."""
    paths = {table: folder / f"{table.name}.csv" for table in CSV_RECORDS}
    for table, path in paths.items():
        path.write_text(
            f"{','.join(table.columns)}\n{CSV_RECORDS[table]}".replace(old, new),
            "utf-8",
        )
    return {table: str(path) for table, path in paths.items()}
