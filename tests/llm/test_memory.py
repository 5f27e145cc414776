from unittest.mock import Mock

from feedgauge.llm import memory


def test_releases_memory_on_completion_and_preserves_results(monkeypatch):
    release_spy = Mock(wraps=memory._release)
    monkeypatch.setattr(memory, "_release", release_spy)

    @memory.releases_memory
    def double_values(numbers):
        for number in numbers:
            assert not release_spy.called
            yield 2 * number

    assert list(double_values([1, 2])) == [2, 4] and release_spy.call_count == 1
    assert memory.releases_memory(max)(1, 2) == 2 and release_spy.call_count == 2
