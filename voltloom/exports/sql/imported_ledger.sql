SELECT converted_test_ch, lasttime, record_length FROM ledger
