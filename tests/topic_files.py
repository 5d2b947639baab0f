"""A message topic in a folder, made up for tests."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from uuid import uuid4


class TopicFiles:
    """A topic in a folder. Each transaction is a file; numbered lists say which ones are visible."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        os.makedirs(f"{folder}/commits", exist_ok=True)

    def _commits(self) -> list[dict]:
        names = sorted(n for n in os.listdir(f"{self.folder}/commits") if n.endswith(".json"))
        return [json.load(open(f"{self.folder}/commits/{n}")) for n in names]

    def _write(self, name: str, content: object) -> None:
        draft = f"{self.folder}/{uuid4().hex}.draft"
        with open(draft, "w") as file:
            json.dump(content, file)
        os.replace(draft, f"{self.folder}/{name}.json")

    def send(self, messages: Iterable[str]) -> str:
        transaction, count = uuid4().hex, 0
        with open(f"{self.folder}/{transaction}", "w") as file:
            for message in messages:
                file.write(json.dumps(message) + "\n")
                count += 1
        return f"{transaction}:{count}"

    def commit(self, transactions: Sequence[str], delivery: str) -> None:
        commits = self._commits()
        if all(c["delivery"] != delivery for c in commits):
            self._write(f"commits/{len(commits):08d}", {"delivery": delivery, "transactions": list(transactions)})

    def abort(self, transactions: Sequence[str]) -> None:
        """Files that no list names stay invisible."""

    def _files(self) -> Iterator[tuple[str, int, int]]:
        at = 0
        for commit in self._commits():
            for transaction in commit["transactions"]:
                name, count = transaction.split(":")
                yield name, at, at + int(count)
                at += int(count)

    def end(self) -> int:
        return max((end for _, _, end in self._files()), default=0)

    def read(self, start: int, end: int) -> Iterator[str]:
        for name, first, last in self._files():
            if first < end and last > start:
                with open(f"{self.folder}/{name}") as file:
                    for at, line in enumerate(file, first):
                        if start <= at < end:
                            yield json.loads(line)

    def committed(self, group: str) -> int | None:
        path = f"{self.folder}/{group}.json"
        return json.load(open(path)) if os.path.exists(path) else None

    def set_committed(self, group: str, position: int) -> None:
        self._write(group, position)
