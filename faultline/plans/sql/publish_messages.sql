-- Distinct publish messages with their arrival minute.
SELECT DISTINCT msg_id, kafka_partition, kafka_offset, arrived_at,
       epoch_ms(arrived_at) // 60000 AS tick, value
FROM publish_msgs
