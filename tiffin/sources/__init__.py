"""Reading and writing the order tables and topics."""
