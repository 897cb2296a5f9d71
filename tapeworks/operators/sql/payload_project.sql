SELECT DISTINCT msg_partition, msg_offset, hex(msg_value) AS value_hex FROM topic_records
