"""Stand-in model clients for tests, made up: no network, deterministic replies."""

import hashlib


class EchoClient:
    def complete(self, prompt: str) -> str:
        return "　 \n" + hashlib.md5(prompt.encode("utf-8")).hexdigest() + " \t\r\n"


class FlakyClient(EchoClient):
    def complete(self, prompt: str) -> str:
        if "Vino" in prompt:
            raise RuntimeError("service unavailable")
        return super().complete(prompt)


class DownClient:
    def complete(self, prompt: str) -> str:
        raise ConnectionError("endpoint down")


def echo():
    return EchoClient()


def flaky():
    return FlakyClient()


def down():
    return DownClient()
