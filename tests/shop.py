"""Order data for a fictional shop, small enough to verify every result by hand.

The eight records include a duplicate, a missing postal code, a missing sales amount and an outlier.
Product P1 has two names, and postal code 200 maps to two cities.
"""

HEADER = (
    "Order ID,Order Date,Ship Date,Customer ID,Customer Name,Segment,Country,City,State,"
    "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales"
)
ANN_CUSTOMER_FIELDS = "C1,Ann,Consumer,US,Ames,Iowa,100,Central"
RECORDS = [
    f'O1,01/02/2017,05/02/2017,{ANN_CUSTOMER_FIELDS},P1,Office,Paper,"Pad 8"" x 10"", ruled",10.0',
    f'O1,01/02/2017,05/02/2017,{ANN_CUSTOMER_FIELDS},P1,Office,Paper,"Pad 8"" x 10"", ruled",10.0',
    f"O2,15/03/2017,16/03/2017,{ANN_CUSTOMER_FIELDS},P2,Tech,Phones,Phone,20.0",
    "O3,30/06/2017,02/07/2017,C2,Bob,Corporate,US,Troy,Ohio,200,East,P1,Office,Paper,Pad II,30.0",
    "O4,01/01/2018,03/01/2018,C2,Bob,Corporate,US,Troy,Ohio,,East,P3,Office,Labels,Label,40.0",
    "O5,31/12/2018,02/01/2019,C3,Cy,Consumer,US,Lima,Ohio,200,East,P2,Tech,Phones,Phone,50.0",
    "O6,31/12/2018,02/01/2019,C3,Cy,Consumer,US,Lima,Ohio,300,East,P3,Office,Labels,Label,9000.0",
    "O7,04/07/2018,05/07/2018,C4,Di,Home,US,Lima,Ohio,300,East,P3,Office,Labels,Label,",
]

EXPECTED_REPORTS = {
    "category": [
        ("Office", "Label", 40.0),
        ("Office", 'Pad 8" x 10", ruled', 40.0),
        ("Office", "Pad II", 40.0),
        ("Tech", "Phone", 70.0),
    ],
    "sub_category": [
        ("Labels", "Label", 40.0),
        ("Paper", 'Pad 8" x 10", ruled', 40.0),
        ("Paper", "Pad II", 40.0),
        ("Phones", "Phone", 70.0),
    ],
    "location_segment": [
        ("US", "East", "Ohio", "Lima", "Corporate", 70.0),
        ("US", "East", "Ohio", "Troy", "Corporate", 70.0),
        ("US", "East", "Ohio", "Lima", "Consumer", 50.0),
        ("US", "East", "Ohio", "Troy", "Consumer", 50.0),
        ("US", "Central", "Iowa", "Ames", "Consumer", 30.0),
    ],
    "monthly": [
        (2017, 2, 10.0),
        (2017, 3, 20.0),
        (2017, 6, 30.0),
        (2018, 1, 40.0),
        (2018, 12, 50.0),
    ],
    "quarterly": [(2017, 1, 30.0), (2017, 2, 30.0), (2018, 1, 40.0), (2018, 4, 50.0)],
    "yearly": [(2017, 60.0), (2018, 90.0)],
    "location": [
        ("East", "Ohio", "Lima", 120.0),
        ("East", "Ohio", "Troy", 120.0),
        ("Central", "Iowa", "Ames", 30.0),
    ],
}


def write_order_file(
    directory, file_name="orders.csv", records=RECORDS, header=HEADER, line_end="\n"
):
    """Write an order CSV file to ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / file_name).write_bytes(line_end.join([header, *records, ""]).encode())
    return str(directory)
