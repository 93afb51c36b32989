from tests.fixtures import data_dir, lake, odd_dir, sample_dir, spark

__all__ = ["data_dir", "lake", "odd_dir", "sample_dir", "spark"]
