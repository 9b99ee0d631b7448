from salesatlas.llm.counting import count_cells


def test_sums_cell_counts_across_partitions(spark, scattered):
    def square_ids(batch):
        return [batch["id"].to_numpy() ** 2 % 1000]

    expected = [sum(n * n % 1000 == cell for n in range(3000)) for cell in range(1000)]
    assert (
        count_cells(spark.range(3000, numPartitions=7), square_ids, 1000).tolist()
        == expected
    )
    assert count_cells(spark.range(0), square_ids, 3).tolist() == [0, 0, 0]
