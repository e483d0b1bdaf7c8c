"""Tests that short boosting tasks set TCP_NODELAY to avoid waiting for TCP acknowledgements."""

import os
import socket
import sys
from contextlib import suppress

import pytest

from terrasift.learning import growth
from terrasift.shipping import ship_source


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_histogram_task_enables_tcp_nodelay(spark, n_tasks):
    def check_nodelay_after_histograms(partition):
        sockets = []
        for fd in map(int, os.listdir("/dev/fd")):
            with suppress(OSError):
                if os.readlink(f"/dev/fd/{fd}").startswith("socket:"):
                    sockets.append(socket.socket(fileno=os.dup(fd)))
        tcp_sockets = [sock for sock in sockets if sock.proto == socket.IPPROTO_TCP]
        for sock in tcp_sockets:
            sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 0)
        list(
            growth._compute_histograms_from_copy(
                growth._StepHistory("none", range(0), {}), 0, partition
            )
        )
        yield any(
            sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
            for sock in tcp_sockets
        )
        for sock in sockets:
            sock.close()

    ship_source(spark)
    placeholder_rdd = spark.sparkContext.parallelize([b""] * n_tasks, n_tasks)
    assert (
        placeholder_rdd.mapPartitions(check_nodelay_after_histograms).collect()
        == [sys.platform == "linux"] * n_tasks
    )
