"""Tables that Structured Streaming keeps up to date as records and feed messages arrive.

Reports can arrive years late and redeliveries weeks late, so these jobs set no watermark: late data
is never dropped, and results do not depend on arrival order or micro-batch boundaries. The trade-off
is state that grows with the number of messages, so it is stored in RocksDB instead of on the heap.
"""
