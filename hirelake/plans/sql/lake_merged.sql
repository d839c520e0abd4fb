WITH loaded AS {{keyed_lake_rows}} FROM {{first_rows_merged}}
